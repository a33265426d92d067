with tab as (select t.object_id, t.schema_id, s.schema_name, t.table_name, t.type_desc, t.modify_date from src_tables t join src_schemas s on s.schema_id = t.schema_id), cols as (select distinct * from src_columns)
select c.table_schema as schema_name, c.table_name, c.column_name, c.ordinal_position as ordinal, c.data_type,
       c.is_nullable = 'YES' as nullable, c.character_maximum_length as max_length,
       c.numeric_precision as num_precision, c.numeric_scale as num_scale
from cols c where exists (select 1 from tab t where t.schema_name = c.table_schema and t.table_name = c.table_name)
