with cells as (
select 'customer' as t, c, v from (select 'i' || c_custkey as c_custkey, 't' || c_name as c_name, 'i' || c_nationkey as c_nationkey, 't' || c_mktsegment as c_mktsegment from customer) unpivot include nulls (v for c in (c_custkey, c_name, c_nationkey, c_mktsegment))
union all
select 'supplier' as t, c, v from (select 'i' || s_suppkey as s_suppkey, 't' || s_name as s_name, 'i' || s_nationkey as s_nationkey from supplier) unpivot include nulls (v for c in (s_suppkey, s_name, s_nationkey))
union all
select 'part' as t, c, v from (select 'i' || p_partkey as p_partkey, 't' || p_name as p_name, 't' || p_brand as p_brand, 't' || p_type as p_type, 'i' || p_size as p_size from part) unpivot include nulls (v for c in (p_partkey, p_name, p_brand, p_type, p_size))
union all
select 'orders' as t, c, v from (select 'i' || o_orderkey as o_orderkey, 'i' || o_custkey as o_custkey, 't' || o_orderstatus as o_orderstatus, 't' || o_orderpriority as o_orderpriority from orders) unpivot include nulls (v for c in (o_orderkey, o_custkey, o_orderstatus, o_orderpriority))
union all
select 'lineitem' as t, c, v from (select 'i' || l_orderkey as l_orderkey, 'i' || l_partkey as l_partkey, 'i' || l_suppkey as l_suppkey, 'i' || l_linenumber as l_linenumber, 't' || l_returnflag as l_returnflag, 't' || l_linestatus as l_linestatus from lineitem) unpivot include nulls (v for c in (l_orderkey, l_partkey, l_suppkey, l_linenumber, l_returnflag, l_linestatus))
union all
select 'nation' as t, c, v from (select 'i' || n_nationkey as n_nationkey, 't' || n_name as n_name, 'i' || n_regionkey as n_regionkey from nation) unpivot include nulls (v for c in (n_nationkey, n_name, n_regionkey))
union all
select 'region' as t, c, v from (select 'i' || r_regionkey as r_regionkey, 't' || r_name as r_name from region) unpivot include nulls (v for c in (r_regionkey, r_name))
union all
select 'acct_holders' as t, c, v from (select 'i' || titularid as titularid, 't' || cuenta as cuenta, 't' || nombre as nombre, 't' || sucursal as sucursal from acct_holders) unpivot include nulls (v for c in (titularid, cuenta, nombre, sucursal))
union all
select 'acct_movements' as t, c, v from (select 'i' || movimientoid as movimientoid, 't' || cuenta as cuenta, 't' || sucursal as sucursal, 'i' || ano as ano, 'i' || estado as estado, 't' || descripcion as descripcion, 't' || observaciones as observaciones, 'i' || c_2020 as c_2020, 't' || hash_legado as hash_legado from acct_movements) unpivot include nulls (v for c in (movimientoid, cuenta, sucursal, ano, estado, descripcion, observaciones, c_2020, hash_legado))
), counts as (select t, c, v, count(*) as n from cells group by all),
keys as (select t, c, count(*) as parent_rows from counts group by all having count(*) = count(v) and max(n) = 1),
filled as (select t, c, sum(n) as filled_rows from counts where v is not null group by all)
select a.t as child_table, a.c as child_column, k.t as parent_table, k.c as parent_column,
  any_value(filled_rows)::bigint as filled_rows, sum(a.n)::bigint as matched_rows, any_value(parent_rows) as parent_rows, count(*) as used_rows
from counts a join filled f on f.t = a.t and f.c = a.c join counts b on a.v = b.v join keys k on k.t = b.t and k.c = b.c
where (a.t, a.c) <> (b.t, b.c)
group by a.t, a.c, k.t, k.c having sum(a.n) * 100 >= any_value(filled_rows) * 99
