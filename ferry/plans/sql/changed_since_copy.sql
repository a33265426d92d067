with l as (select distinct path, name, size, modification_time from dest_listing),
folders as (
  select lower(regexp_extract(path, '^/mnt/replica/([^/]+)/[^/]+/$', 1)) as s,
         lower(regexp_extract(path, '^/mnt/replica/[^/]+/([^/]+)/$', 1)) as t, max(modification_time) as ft
  from l where regexp_matches(path, '^/mnt/replica/[^/]+/[^/]+/$') group by 1, 2),
files as (
  select lower(regexp_extract(path, '^/mnt/replica/([^/]+)/', 1)) as s,
         lower(regexp_extract(path, '^/mnt/replica/[^/]+/([^/]+)/', 1)) as t,
         count(*) as n, sum(size) as b, max(modification_time) as lt
  from l where regexp_matches(path, '^/mnt/replica/[^/]+/[^/]+/[^/]+$')
   and starts_with(regexp_extract(path, '([^/]+)$', 1), 'part-') group by 1, 2),
stored as (
  select f.s as schema_name, f.t as table_name, coalesce(n, 0)::bigint as data_files,
         coalesce(b, 0)::bigint as data_bytes, greatest(ft, lt) as last_modified
  from folders f left join files g on g.s = f.s and g.t = f.t)
select d.object_id, d.schema_name, d.table_name, d.modify_date, st.last_modified as copied_at
from (select t.object_id, t.schema_id, s.schema_name, t.table_name, t.type_desc, t.modify_date from src_tables t join src_schemas s on s.schema_id = t.schema_id) d join stored st on st.schema_name = lower(d.schema_name) and st.table_name = lower(d.table_name)
where d.modify_date > st.last_modified
