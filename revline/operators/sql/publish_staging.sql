-- uses: stg_accounts, stg_opportunities, stg_stage_history, stg_contacts, stg_contact_roles, stg_leads, stg_calls, stg_call_trackers, stg_campaigns, stg_lead_activities, stg_product_users, stg_product_events
select 'stg_accounts' as table_name, count(*) as row_count from stg_accounts
union all
select 'stg_opportunities' as table_name, count(*) as row_count from stg_opportunities
union all
select 'stg_stage_history' as table_name, count(*) as row_count from stg_stage_history
union all
select 'stg_contacts' as table_name, count(*) as row_count from stg_contacts
union all
select 'stg_contact_roles' as table_name, count(*) as row_count from stg_contact_roles
union all
select 'stg_leads' as table_name, count(*) as row_count from stg_leads
union all
select 'stg_calls' as table_name, count(*) as row_count from stg_calls
union all
select 'stg_call_trackers' as table_name, count(*) as row_count from stg_call_trackers
union all
select 'stg_campaigns' as table_name, count(*) as row_count from stg_campaigns
union all
select 'stg_lead_activities' as table_name, count(*) as row_count from stg_lead_activities
union all
select 'stg_product_users' as table_name, count(*) as row_count from stg_product_users
union all
select 'stg_product_events' as table_name, count(*) as row_count from stg_product_events
