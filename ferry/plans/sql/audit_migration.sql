select s.schema_name, s.table_name, s.row_count as source_rows, d.row_count as dest_rows,
       abs(s.row_count - coalesce(d.row_count, 0))::bigint as missing_rows,
       case when d.row_count is null then 'absent' when d.row_count = s.row_count then 'ok'
            when d.row_count < s.row_count then 'short' else 'excess' end as status
from (select 'Contabilidad' as schema_name, 'movimientos' as table_name, (select count(*) from acct_movements)::bigint as row_count
union all select 'Contabilidad', 'titulares', (select count(*) from acct_holders)::bigint) s left join (select 'Contabilidad' as schema_name, 'movimientos' as table_name, (select count(*) from pub_movements)::bigint as row_count
union all select 'Contabilidad', 'titulares', null::bigint) d on d.schema_name = s.schema_name and d.table_name = s.table_name
