select lower(schema_name) as lower_name, count(*)::bigint as schemas,
       list_sort(list(schema_name)) as schema_names
from src_schemas group by lower(schema_name) having count(*) >= 2
