select s.schema_id, s.schema_name from src_schemas s where exists (select 1 from src_tables t where t.schema_id = s.schema_id)
