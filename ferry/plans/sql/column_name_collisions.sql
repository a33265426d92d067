select table_schema, table_name, target_name, count(*)::bigint as columns,
       list_sort(list(column_name)) as column_names
from (select distinct table_schema, table_name, column_name, case when regexp_matches(lower(column_name), '^\s*[+-]?[0-9]+(_[0-9]+)*\s*$') then 'C_' || lower(column_name) else translate(lower(column_name), 'áéíóúäëïöüñ', 'aeiouaeioun') end as target_name from src_columns)
group by table_schema, table_name, target_name having count(*) >= 2
