select distinct table_schema, table_name, column_name, data_type, case when data_type in ('char', 'varchar', 'nvarchar') then 'string' when data_type = 'bit' then 'boolean' when data_type = 'datetime' then 'timestamp' when data_type = 'varbinary' then 'binary' when data_type in ('smallint', 'int', 'bigint', 'date') then data_type when data_type = 'tinyint' then 'smallint' when data_type = 'float' then 'double' when data_type in ('decimal', 'numeric') then 'decimal(' || numeric_precision || ',' || numeric_scale || ')' end as target_type,
       is_nullable = 'YES' as nullable
from src_columns
