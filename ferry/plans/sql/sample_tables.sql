with cand as (
  select t.object_id, t.schema_name, t.table_name,
         row_number() over (partition by t.schema_id order by md5('42:' || t.schema_name || '.' || t.table_name),
                            t.table_name, t.object_id) as rk,
         count(*) over (partition by t.schema_id) as n
  from (select t.object_id, t.schema_id, s.schema_name, t.table_name, t.type_desc, t.modify_date from src_tables t join src_schemas s on s.schema_id = t.schema_id) t where t.schema_id in (select schema_id from (select schema_id, schema_name from (
  select *, row_number() over (order by md5('42:' || schema_name), schema_name, schema_id) as rk, count(*) over () as n
  from (select s.schema_id, s.schema_name from src_schemas s where exists (select 1 from src_tables t where t.schema_id = s.schema_id))) where (rk - 1) * 100 < n * 25 or n = 1)))
select object_id, schema_name, table_name from cand where (rk - 1) * 100 < n * 25 or n = 1
