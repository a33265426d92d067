select schema_id, schema_name from (
  select *, row_number() over (order by md5('42:' || schema_name), schema_name, schema_id) as rk, count(*) over () as n
  from (select s.schema_id, s.schema_name from src_schemas s where exists (select 1 from src_tables t where t.schema_id = s.schema_id))) where (rk - 1) * 100 < n * 25 or n = 1
