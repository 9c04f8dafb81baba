-- uses: dim_accounts, dim_reps, fct_opportunities, fct_calls, fct_funnel, fct_product_usage, stg_opportunities, stg_stage_history
select 'dim_accounts' as extract_name, count(*) as row_count from dim_accounts
union all
select 'dim_reps' as extract_name, count(*) as row_count from dim_reps
union all
select 'fct_opportunities' as extract_name, count(*) as row_count from fct_opportunities
union all
select 'fct_calls' as extract_name, count(*) as row_count from fct_calls
union all
select 'fct_funnel' as extract_name, count(*) as row_count from fct_funnel
union all
select 'fct_product_usage' as extract_name, count(*) as row_count from fct_product_usage
union all
select 'stg_opportunities' as extract_name, count(*) as row_count from stg_opportunities
union all
select 'stg_stage_history' as extract_name, count(*) as row_count from stg_stage_history
