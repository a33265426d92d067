with h as (select lower(rtrim(cuenta, ' ')) as k, list_sort(list(titularid)) as titularids from acct_holders group by 1),
     m as (select cuenta, count(*) as movements from acct_movements where cuenta is not null group by 1)
select cuenta, movements, titularids from m join h on lower(rtrim(cuenta, ' ')) = k
where not exists (select 1 from acct_holders a where a.cuenta = m.cuenta)
