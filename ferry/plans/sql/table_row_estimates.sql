select t.object_id, s.schema_name, t.table_name, e.estimated_rows, e.partitions
from src_tables t join src_schemas s on s.schema_id = t.schema_id join (select object_id, sum(rows)::bigint as estimated_rows, count(*)::bigint as partitions
from src_partitions where index_id in (0, 1) group by object_id) e on e.object_id = t.object_id
where t.type_desc = 'USER_TABLE'
