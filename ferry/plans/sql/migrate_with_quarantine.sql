select 'Contabilidad' as schema_name, 'movimientos' as table_name, count(*) as source_rows,
       count(*) filter (where movimientoid is not null and cuenta is not null and fecha_alta is not null and importe is not null) as loaded_rows,
       count(*) filter (where movimientoid is null or cuenta is null or fecha_alta is null or importe is null) as quarantined_rows from acct_movements
union all
select 'Contabilidad', 'titulares', count(*), count(*) filter (where titularid is not null and cuenta is not null and fecha_alta is not null and activo is not null),
       count(*) filter (where titularid is null or cuenta is null or fecha_alta is null or activo is null) from acct_holders
