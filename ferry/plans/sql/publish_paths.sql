select object_id, schema_name, table_name, path, count(*) over (partition by path) > 1 as shared
from (select *, '/mnt/replica/' || lower(schema_name) || '/' || lower(table_name) as path from (select t.object_id, t.schema_id, s.schema_name, t.table_name, t.type_desc, t.modify_date from src_tables t join src_schemas s on s.schema_id = t.schema_id))
