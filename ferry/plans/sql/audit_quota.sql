with tab as (select t.object_id, t.schema_id, s.schema_name, t.table_name, t.type_desc, t.modify_date from src_tables t join src_schemas s on s.schema_id = t.schema_id),
m as (select s.schema_name, count(t.object_id)::bigint as tables from (select s.schema_id, s.schema_name from src_schemas s where exists (select 1 from src_tables t where t.schema_id = s.schema_id)) s
      left join tab t on t.schema_id = s.schema_id group by s.schema_id, s.schema_name)
select schema_name, tables, (case when tables = 1 then 1 else (tables * 25 + 99) // 100 end)::bigint as quota from m
