with tab as (select distinct schema_name, table_name from (select t.object_id, t.schema_id, s.schema_name, t.table_name, t.type_desc, t.modify_date from src_tables t join src_schemas s on s.schema_id = t.schema_id)),
cols as (select distinct table_schema, table_name, column_name, ordinal_position, is_nullable,
                case when regexp_matches(lower(column_name), '^\s*[+-]?[0-9]+(_[0-9]+)*\s*$') then 'C_' || lower(column_name) else translate(lower(column_name), 'áéíóúäëïöüñ', 'aeiouaeioun') end as tn, case when data_type in ('char', 'varchar', 'nvarchar') then 'string' when data_type = 'bit' then 'boolean' when data_type = 'datetime' then 'timestamp' when data_type = 'varbinary' then 'binary' when data_type in ('smallint', 'int', 'bigint', 'date') then data_type when data_type = 'tinyint' then 'smallint' when data_type = 'float' then 'double' when data_type in ('decimal', 'numeric') then 'decimal(' || numeric_precision || ',' || numeric_scale || ')' end as tt from src_columns),
kept as (select c.* from cols c join tab t on t.schema_name = c.table_schema and t.table_name = c.table_name
         where tt is not null)
select table_schema as schema_name, table_name, count(*)::bigint as column_count,
       case when count(distinct tn) = count(*) then
         string_agg('`' || replace(tn, '`', '``') || '` ' || tt || case when is_nullable = 'NO' then ' NOT NULL' else '' end,
                    ', ' order by ordinal_position) end as ddl
from kept group by table_schema, table_name
