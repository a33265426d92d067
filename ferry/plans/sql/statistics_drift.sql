with est as (
  select object_id, sum(rows)::bigint as estimated_rows from src_partitions
  where index_id in (0, 1) group by object_id),
act as (select 11::bigint as object_id, count(*)::bigint as actual_rows from acct_movements
        union all select 12::bigint, count(*)::bigint from acct_holders)
select a.object_id, t.table_name, e.estimated_rows, a.actual_rows, (a.actual_rows - e.estimated_rows)::bigint as difference
from act a join src_tables t on t.object_id = a.object_id left join est e on e.object_id = a.object_id
