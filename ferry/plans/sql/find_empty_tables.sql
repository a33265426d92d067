select t.object_id, s.schema_name, t.table_name
from src_tables t join src_schemas s on s.schema_id = t.schema_id
where t.type_desc = 'USER_TABLE' and t.object_id in (select object_id from src_partitions where index_id in (0, 1) group by object_id having sum(rows) = 0)
