with stored as (select distinct lower(regexp_extract(path, '^/mnt/replica/([^/]+)/[^/]+/$', 1)) as s, lower(regexp_extract(path, '^/mnt/replica/[^/]+/([^/]+)/$', 1)) as t from dest_listing where regexp_matches(path, '^/mnt/replica/[^/]+/[^/]+/$'))
select object_id, schema_name, table_name from (select t.object_id, t.schema_id, s.schema_name, t.table_name, t.type_desc, t.modify_date from src_tables t join src_schemas s on s.schema_id = t.schema_id) d
where not exists (select 1 from stored where s = lower(d.schema_name) and t = lower(d.table_name))
