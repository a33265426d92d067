select 'Contabilidad' as schema_name, 'movimientos' as table_name, (select count(*) from pub_movements)::bigint as row_count
union all select 'Contabilidad', 'titulares', null::bigint
