select 'sales' as schema_name, 'customer' as table_name, count(*)::bigint as rows, sum(c_custkey)::bigint as key_sum from customer
union all
select 'sales' as schema_name, 'orders' as table_name, count(*)::bigint as rows, sum(o_orderkey)::bigint as key_sum from orders
union all
select 'sales' as schema_name, 'lineitem' as table_name, count(*)::bigint as rows, sum(l_orderkey)::bigint as key_sum from lineitem
union all
select 'supply' as schema_name, 'part' as table_name, count(*)::bigint as rows, sum(p_partkey)::bigint as key_sum from part
union all
select 'supply' as schema_name, 'supplier' as table_name, count(*)::bigint as rows, sum(s_suppkey)::bigint as key_sum from supplier
union all
select 'geo' as schema_name, 'region' as table_name, count(*)::bigint as rows, sum(r_regionkey)::bigint as key_sum from region
union all
select 'geo' as schema_name, 'nation' as table_name, count(*)::bigint as rows, sum(n_nationkey)::bigint as key_sum from nation
union all
select 'web' as schema_name, 'events' as table_name, count(*)::bigint as rows, sum(event_id)::bigint as key_sum from events
union all
select 'web' as schema_name, 'pages' as table_name, count(*)::bigint as rows, sum(page_id)::bigint as key_sum from pages
union all
select 'corpus' as schema_name, 'documents' as table_name, count(*)::bigint as rows, sum(doc_id)::bigint as key_sum from documents
union all
select 'corpus' as schema_name, 'embeddings' as table_name, count(*)::bigint as rows, sum(vec_id)::bigint as key_sum from embeddings
union all
select 'corpus' as schema_name, 'benchmark' as table_name, count(*)::bigint as rows, sum(item_id)::bigint as key_sum from benchmark
union all
select 'corpus' as schema_name, 'labels' as table_name, count(*)::bigint as rows, sum(doc_id)::bigint as key_sum from labels
union all
select 'corpus' as schema_name, 'conversations' as table_name, count(*)::bigint as rows, sum(conv_id)::bigint as key_sum from conversations
