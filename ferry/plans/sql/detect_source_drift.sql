with t as (select movimientoid, 1 as s, 0 as c from acct_movements
           union all select movimientoid, 0, 1 from pub_movements),
g as (select movimientoid, sum(s) as sc, sum(c) as cc from t group by movimientoid having sum(s) <> sum(c)),
mark as (select max(movimientoid) as m from pub_movements),
k as (select case when sc = 0 then 'removed_at_source' when cc > sc then 'repeated_in_copy'
                  when cc = 0 and ((select m from mark) is null or movimientoid > (select m from mark)) then 'added_after_copy'
                  else 'lost_in_copy' end as kind, abs(sc - cc) as d from g),
kinds as (select * from (values ('added_after_copy'), ('removed_at_source'), ('lost_in_copy'), ('repeated_in_copy')) v(kind))
select kinds.kind, count(k.d)::bigint as ids, coalesce(sum(k.d), 0)::bigint as rows
from kinds left join k on k.kind = kinds.kind group by kinds.kind
