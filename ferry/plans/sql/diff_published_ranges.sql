with t as (select movimientoid as id, 1 as s, 0 as c from acct_movements
           union all select movimientoid, 0, 1 from pub_movements),
g as (select id, sum(s) as sc, sum(c) as cc from t where id is not null group by id having sum(s) <> sum(c)),
k as (select id, case when cc < sc then 'missing' else 'extra' end as kind, abs(sc - cc) as d from g),
r as (select *, id - row_number() over (partition by kind order by id) as grp from k)
select kind, min(id) as first_id, max(id) as last_id, count(*)::bigint as ids, sum(d)::bigint as rows
from r group by kind, grp
