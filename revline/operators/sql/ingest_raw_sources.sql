select 'accounts' as table_name, count(*) as row_count from accounts
union all
select 'opportunities' as table_name, count(*) as row_count from opportunities
union all
select 'stage_history' as table_name, count(*) as row_count from stage_history
union all
select 'contacts' as table_name, count(*) as row_count from contacts
union all
select 'contact_roles' as table_name, count(*) as row_count from contact_roles
union all
select 'leads' as table_name, count(*) as row_count from leads
union all
select 'calls' as table_name, count(*) as row_count from calls
union all
select 'call_trackers' as table_name, count(*) as row_count from call_trackers
union all
select 'campaigns' as table_name, count(*) as row_count from campaigns
union all
select 'lead_activities' as table_name, count(*) as row_count from lead_activities
union all
select 'product_users' as table_name, count(*) as row_count from product_users
union all
select 'product_events' as table_name, count(*) as row_count from product_events
