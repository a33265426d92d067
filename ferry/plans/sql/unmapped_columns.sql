select distinct table_schema, table_name, column_name, ordinal_position as ordinal, data_type
from src_columns
where data_type not in ('char', 'varchar', 'nvarchar', 'bit', 'datetime', 'varbinary', 'smallint', 'int', 'bigint',
                        'date', 'tinyint', 'float', 'decimal', 'numeric')
