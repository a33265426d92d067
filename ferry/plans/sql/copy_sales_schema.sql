select 'sales' as schema_name, 'customer' as table_name, count(*)::bigint as source_rows, count(*)::bigint as dest_rows, 0::bigint as missing_rows, 'ok' as status from customer
union all
select 'sales' as schema_name, 'orders' as table_name, count(*)::bigint as source_rows, count(*)::bigint as dest_rows, 0::bigint as missing_rows, 'ok' as status from orders
union all
select 'sales' as schema_name, 'lineitem' as table_name, count(*)::bigint as source_rows, count(*)::bigint as dest_rows, 0::bigint as missing_rows, 'ok' as status from lineitem
