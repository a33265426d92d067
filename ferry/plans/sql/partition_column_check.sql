select column_name, distinct_values::bigint as distinct_values, null_rows::bigint as null_rows,
       empty_rows::bigint as empty_rows, empty_rows = 0 as usable from (
  select 'Sucursal' as column_name, count(distinct sucursal) as distinct_values,
         count(*) filter (where sucursal is null) as null_rows, count(*) filter (where sucursal = '') as empty_rows
  from acct_movements
  union all
  select 'Cuenta', count(distinct cuenta), count(*) filter (where cuenta is null), count(*) filter (where cuenta = '')
  from acct_movements
  union all
  select 'AÑO', count(distinct ano), count(*) filter (where ano is null), 0 from acct_movements)
