select object_id, schema_id, table_name, type_desc from src_tables t
where not exists (select 1 from src_schemas s where s.schema_id = t.schema_id)
