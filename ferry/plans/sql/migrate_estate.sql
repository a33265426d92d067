with r as (
  select 'movimientos' as table_name, count(*) as source_rows,
         case when count(*) filter (where movimientoid is null or cuenta is null or fecha_alta is null or importe is null) > 0 then null else count(*) end as dest_rows from acct_movements
  union all
  select 'titulares', count(*), case when count(*) filter (where titularid is null or cuenta is null or fecha_alta is null or activo is null) > 0 then null else count(*) end from acct_holders)
select 'Contabilidad' as schema_name, table_name, source_rows::bigint as source_rows, dest_rows::bigint as dest_rows,
       abs(source_rows - coalesce(dest_rows, 0))::bigint as missing_rows,
       case when dest_rows is null then 'absent' when dest_rows = source_rows then 'ok'
            when dest_rows < source_rows then 'short' else 'excess' end as status
from r
