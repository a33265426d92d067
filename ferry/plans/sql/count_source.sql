select 'Contabilidad' as schema_name, 'movimientos' as table_name, (select count(*) from acct_movements)::bigint as row_count
union all select 'Contabilidad', 'titulares', (select count(*) from acct_holders)::bigint
