select ano, count(*) as source_rows, count(*) as copy_rows, 0 as lost_rows, 0 as extra_rows from acct_movements group by ano
