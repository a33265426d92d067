select 'Contabilidad' as schema_name, 'Movimientos' as table_name,
       case when count(*) filter (where movimientoid is null or cuenta is null or fecha_alta is null or importe is null) > 0 then null else count(*) end::bigint as rows_written,
       case when count(*) filter (where movimientoid is null or cuenta is null or fecha_alta is null or importe is null) > 0 then 'refused' else 'loaded' end as status
from acct_movements
union all
select 'Contabilidad', 'Titulares',
       case when count(*) filter (where titularid is null or cuenta is null or fecha_alta is null or activo is null) > 0 then null else count(*) end::bigint,
       case when count(*) filter (where titularid is null or cuenta is null or fecha_alta is null or activo is null) > 0 then 'refused' else 'loaded' end
from acct_holders
