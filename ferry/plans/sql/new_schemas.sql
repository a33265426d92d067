with stored as (
  select distinct lower(regexp_extract(path, '^/mnt/replica/([^/]+)/$', 1)) as name from dest_listing
  where regexp_matches(path, '^/mnt/replica/[^/]+/$'))
select schema_id, schema_name from (select s.schema_id, s.schema_name from src_schemas s where exists (select 1 from src_tables t where t.schema_id = s.schema_id)) d
where lower(schema_name) not in (select name from stored)
