select t.object_id, s.schema_name, t.table_name
from src_tables t left join src_schemas s on s.schema_id = t.schema_id
where t.type_desc = 'USER_TABLE'
  and not exists (select 1 from src_partitions p where p.object_id = t.object_id and p.index_id in (0, 1))
