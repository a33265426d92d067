with tab as (select t.object_id, t.schema_id, s.schema_name, t.table_name, t.type_desc, t.modify_date from src_tables t join src_schemas s on s.schema_id = t.schema_id),
kept as (
  select * from tab d
  where not (d.type_desc = 'USER_TABLE' and d.object_id in (select object_id from src_partitions where index_id in (0, 1) group by object_id having sum(rows) = 0))
    and not exists (select 1 from (select distinct lower(regexp_extract(path, '^/mnt/replica/([^/]+)/[^/]+/$', 1)) as s, lower(regexp_extract(path, '^/mnt/replica/[^/]+/([^/]+)/$', 1)) as t from dest_listing where regexp_matches(path, '^/mnt/replica/[^/]+/[^/]+/$')) f where f.s = lower(d.schema_name) and f.t = lower(d.table_name))),
cols as (select distinct * from src_columns)
select c.table_schema as schema_name, c.table_name, c.column_name, c.ordinal_position as ordinal, c.data_type,
       c.is_nullable = 'YES' as nullable, case when regexp_matches(lower(c.column_name), '^\s*[+-]?[0-9]+(_[0-9]+)*\s*$') then 'C_' || lower(c.column_name) else translate(lower(c.column_name), 'áéíóúäëïöüñ', 'aeiouaeioun') end as target_name,
       case when c.data_type in ('char', 'varchar', 'nvarchar') then 'string' when c.data_type = 'bit' then 'boolean' when c.data_type = 'datetime' then 'timestamp' when c.data_type = 'varbinary' then 'binary' when c.data_type in ('smallint', 'int', 'bigint', 'date') then c.data_type when c.data_type = 'tinyint' then 'smallint' when c.data_type = 'float' then 'double' when c.data_type in ('decimal', 'numeric') then 'decimal(' || c.numeric_precision || ',' || c.numeric_scale || ')' end as target_type
from cols c where exists (select 1 from kept k where k.schema_name = c.table_schema and k.table_name = c.table_name)
