with sch as (select s.schema_id, s.schema_name from src_schemas s where exists (select 1 from src_tables t where t.schema_id = s.schema_id)), tab as (select t.object_id, t.schema_id, s.schema_name, t.table_name, t.type_desc, t.modify_date from src_tables t join src_schemas s on s.schema_id = t.schema_id),
per as (
  select s.schema_name, 1::bigint as schema_count, count(t.object_id)::bigint as table_count,
         coalesce(list_sort(list(t.table_name) filter (where t.table_name is not null)), []::varchar[]) as table_names
  from sch s left join tab t on t.schema_id = s.schema_id group by s.schema_id, s.schema_name)
select * from per
union all
select null, count(*)::bigint, coalesce(sum(table_count), 0)::bigint, null from per
