with s as (select cuenta, count(*) as n from acct_movements group by cuenta),
c as (select cuenta, count(*) as n from pub_movements group by cuenta)
select s.cuenta, s.n::bigint as source_rows, c.n::bigint as dest_rows, abs(s.n - coalesce(c.n, 0))::bigint as missing_rows,
       case when c.n is null then 'absent' when c.n = s.n then 'ok' when c.n < s.n then 'short' else 'excess' end as status
from s left join c on c.cuenta = s.cuenta
