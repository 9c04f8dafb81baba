-- uses: dim_accounts, dim_reps, fct_opportunities, fct_calls, fct_funnel, fct_product_usage
select 'dim_accounts' as table_name, count(*) as row_count from dim_accounts
union all
select 'dim_reps' as table_name, count(*) as row_count from dim_reps
union all
select 'fct_opportunities' as table_name, count(*) as row_count from fct_opportunities
union all
select 'fct_calls' as table_name, count(*) as row_count from fct_calls
union all
select 'fct_funnel' as table_name, count(*) as row_count from fct_funnel
union all
select 'fct_product_usage' as table_name, count(*) as row_count from fct_product_usage
