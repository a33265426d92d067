with flags as (
  select object_id, schema_name, table_name, regexp_matches(table_name, '[^A-Za-z0-9_]') as unusable,
         count(*) over (partition by schema_id, lower(table_name)) > 1 as collides
  from (select t.object_id, t.schema_id, s.schema_name, t.table_name from src_tables t
        join src_schemas s on s.schema_id = t.schema_id))
select * from flags where unusable or collides
