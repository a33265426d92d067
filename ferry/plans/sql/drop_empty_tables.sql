select object_id, schema_name, table_name, type_desc from (select t.object_id, t.schema_id, s.schema_name, t.table_name, t.type_desc, t.modify_date from src_tables t join src_schemas s on s.schema_id = t.schema_id) d
where not exists (select 1 from src_tables t where t.object_id = d.object_id and t.type_desc = 'USER_TABLE'
                  and t.object_id in (select object_id from src_partitions where index_id in (0, 1) group by object_id having sum(rows) = 0))
