-- uses: stg_accounts, stg_opportunities, stg_stage_history, stg_contacts, stg_contact_roles, stg_leads, stg_calls, stg_call_trackers, stg_campaigns, stg_lead_activities, stg_product_users, stg_product_events, dim_accounts, dim_reps, fct_opportunities, fct_calls, fct_funnel, fct_product_usage
select 'raw' as layer, 'accounts' as table_name, count(*) as row_count from accounts
union all
select 'raw' as layer, 'opportunities' as table_name, count(*) as row_count from opportunities
union all
select 'raw' as layer, 'stage_history' as table_name, count(*) as row_count from stage_history
union all
select 'raw' as layer, 'contacts' as table_name, count(*) as row_count from contacts
union all
select 'raw' as layer, 'contact_roles' as table_name, count(*) as row_count from contact_roles
union all
select 'raw' as layer, 'leads' as table_name, count(*) as row_count from leads
union all
select 'raw' as layer, 'calls' as table_name, count(*) as row_count from calls
union all
select 'raw' as layer, 'call_trackers' as table_name, count(*) as row_count from call_trackers
union all
select 'raw' as layer, 'campaigns' as table_name, count(*) as row_count from campaigns
union all
select 'raw' as layer, 'lead_activities' as table_name, count(*) as row_count from lead_activities
union all
select 'raw' as layer, 'product_users' as table_name, count(*) as row_count from product_users
union all
select 'raw' as layer, 'product_events' as table_name, count(*) as row_count from product_events
union all
select 'staging', 'stg_accounts', count(*) from stg_accounts
union all
select 'staging', 'stg_opportunities', count(*) from stg_opportunities
union all
select 'staging', 'stg_stage_history', count(*) from stg_stage_history
union all
select 'staging', 'stg_contacts', count(*) from stg_contacts
union all
select 'staging', 'stg_contact_roles', count(*) from stg_contact_roles
union all
select 'staging', 'stg_leads', count(*) from stg_leads
union all
select 'staging', 'stg_calls', count(*) from stg_calls
union all
select 'staging', 'stg_call_trackers', count(*) from stg_call_trackers
union all
select 'staging', 'stg_campaigns', count(*) from stg_campaigns
union all
select 'staging', 'stg_lead_activities', count(*) from stg_lead_activities
union all
select 'staging', 'stg_product_users', count(*) from stg_product_users
union all
select 'staging', 'stg_product_events', count(*) from stg_product_events
union all
select 'mart', 'dim_accounts', count(*) from dim_accounts
union all
select 'mart', 'dim_reps', count(*) from dim_reps
union all
select 'mart', 'fct_opportunities', count(*) from fct_opportunities
union all
select 'mart', 'fct_calls', count(*) from fct_calls
union all
select 'mart', 'fct_funnel', count(*) from fct_funnel
union all
select 'mart', 'fct_product_usage', count(*) from fct_product_usage
