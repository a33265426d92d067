with s as (select movimientoid, count(*) as n from acct_movements group by movimientoid),
c as (select movimientoid, count(*) as n from pub_movements group by movimientoid)
select coalesce(s.movimientoid, c.movimientoid) as movimientoid, coalesce(s.n, 0)::bigint as source_count,
       coalesce(c.n, 0)::bigint as copy_count
from s full outer join c on s.movimientoid = c.movimientoid
where coalesce(s.n, 0) <> coalesce(c.n, 0)
