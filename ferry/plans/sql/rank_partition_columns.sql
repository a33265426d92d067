with cells as (
  unpivot (select columns(* exclude (tipo_cambio, firma))::varchar from acct_movements)
  on columns(*) into name column_name value cell
), filled as (
  select column_name, cell, count(*) as n from cells group by all
), all_rows as (select count(*) as total from acct_movements), names as (
  select column_name from (describe select * exclude (tipo_cambio, firma) from acct_movements)
), sums as (
  select column_name, total, total - coalesce(sum(n), 0) as null_rows, count(n) as filled_values, max(n) as most_rows,
         coalesce(sum(n) filter (where cell = ''), 0) as empty_rows
  from names cross join all_rows left join filled using (column_name) group by column_name, total
), judged as (
  select column_name, filled_values + (null_rows > 0)::int as parts, greatest(coalesce(most_rows, 0), null_rows) as largest,
         null_rows, empty_rows, parts between 2 and 1000 and empty_rows = 0 as usable
  from sums
)
select column_name, case when parts <= 1000 then parts end::bigint as partitions,
       case when parts <= 1000 then largest end::bigint as largest_rows, null_rows::bigint as null_rows,
       empty_rows::bigint as empty_rows, usable,
       case when usable then row_number() over (partition by usable order by largest, parts, column_name) end as rank
from judged
