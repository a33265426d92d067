with o as (select object_id, schema_name, table_name, type_desc from (select t.object_id, t.schema_id, s.schema_name, t.table_name, t.type_desc, t.modify_date from src_tables t join src_schemas s on s.schema_id = t.schema_id) d
where not exists (select 1 from src_tables t where t.object_id = d.object_id and t.type_desc = 'USER_TABLE'
                  and t.object_id in (select object_id from src_partitions where index_id in (0, 1) group by object_id having sum(rows) = 0))),
     n as (select distinct table_schema, table_name, column_name, case when regexp_matches(lower(column_name), '^\s*[+-]?[0-9]+(_[0-9]+)*\s*$') then 'C_' || lower(column_name) else translate(lower(column_name), 'áéíóúäëïöüñ', 'aeiouaeioun') end as target_name from src_columns),
     c as (select table_schema, table_name, max(k) > 1 as collide from (select table_schema, table_name, lower(target_name), count(*) as k from n group by all) group by all),
     u as (select distinct table_schema, table_name from src_columns
           where data_type not in ('char', 'varchar', 'nvarchar', 'bit', 'datetime', 'varbinary', 'smallint', 'int', 'bigint', 'date', 'tinyint', 'float', 'decimal', 'numeric')),
     r as (select o.object_id, o.schema_name, o.table_name, list_filter([
             case when c.collide then 'column_collision' end, case when c.collide is null then 'no_columns' end,
             case when count(*) over (partition by lower(o.schema_name), lower(o.table_name)) > 1 then 'shared_target' end,
             case when u.table_name is not null then 'unmapped_type' end,
             case when not regexp_full_match(o.schema_name || o.table_name, '[A-Za-z0-9_]*') then 'unusable_name' end], lambda x: x is not null) as reasons
           from o left join c on c.table_schema = o.schema_name and c.table_name = o.table_name
                  left join u on u.table_schema = o.schema_name and u.table_name = o.table_name)
select object_id, schema_name, table_name, len(reasons) = 0 as ready, reasons from r
