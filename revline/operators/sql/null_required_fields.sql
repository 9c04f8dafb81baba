select 'accounts' as table_name, 'account_id' as column_name, count(*) filter (where account_id is null) as null_rows, count(*) as total_rows from accounts
union all
select 'opportunities' as table_name, 'opp_id' as column_name, count(*) filter (where opp_id is null) as null_rows, count(*) as total_rows from opportunities
union all
select 'opportunities' as table_name, 'account_id' as column_name, count(*) filter (where account_id is null) as null_rows, count(*) as total_rows from opportunities
union all
select 'opportunities' as table_name, 'close_date' as column_name, count(*) filter (where close_date is null) as null_rows, count(*) as total_rows from opportunities
union all
select 'opportunities' as table_name, 'created_date' as column_name, count(*) filter (where created_date is null) as null_rows, count(*) as total_rows from opportunities
union all
select 'stage_history' as table_name, 'stage_history_id' as column_name, count(*) filter (where stage_history_id is null) as null_rows, count(*) as total_rows from stage_history
union all
select 'stage_history' as table_name, 'opp_id' as column_name, count(*) filter (where opp_id is null) as null_rows, count(*) as total_rows from stage_history
union all
select 'stage_history' as table_name, 'stage' as column_name, count(*) filter (where stage is null) as null_rows, count(*) as total_rows from stage_history
union all
select 'contacts' as table_name, 'contact_id' as column_name, count(*) filter (where contact_id is null) as null_rows, count(*) as total_rows from contacts
union all
select 'contacts' as table_name, 'account_id' as column_name, count(*) filter (where account_id is null) as null_rows, count(*) as total_rows from contacts
union all
select 'contact_roles' as table_name, 'contact_role_id' as column_name, count(*) filter (where contact_role_id is null) as null_rows, count(*) as total_rows from contact_roles
union all
select 'contact_roles' as table_name, 'contact_id' as column_name, count(*) filter (where contact_id is null) as null_rows, count(*) as total_rows from contact_roles
union all
select 'contact_roles' as table_name, 'opp_id' as column_name, count(*) filter (where opp_id is null) as null_rows, count(*) as total_rows from contact_roles
union all
select 'leads' as table_name, 'lead_id' as column_name, count(*) filter (where lead_id is null) as null_rows, count(*) as total_rows from leads
union all
select 'calls' as table_name, 'call_id' as column_name, count(*) filter (where call_id is null) as null_rows, count(*) as total_rows from calls
union all
select 'calls' as table_name, 'call_date' as column_name, count(*) filter (where call_date is null) as null_rows, count(*) as total_rows from calls
union all
select 'call_trackers' as table_name, 'tracker_id' as column_name, count(*) filter (where tracker_id is null) as null_rows, count(*) as total_rows from call_trackers
union all
select 'call_trackers' as table_name, 'call_id' as column_name, count(*) filter (where call_id is null) as null_rows, count(*) as total_rows from call_trackers
union all
select 'call_trackers' as table_name, 'tracker_name' as column_name, count(*) filter (where tracker_name is null) as null_rows, count(*) as total_rows from call_trackers
union all
select 'campaigns' as table_name, 'campaign_id' as column_name, count(*) filter (where campaign_id is null) as null_rows, count(*) as total_rows from campaigns
union all
select 'lead_activities' as table_name, 'activity_id' as column_name, count(*) filter (where activity_id is null) as null_rows, count(*) as total_rows from lead_activities
union all
select 'lead_activities' as table_name, 'lead_id' as column_name, count(*) filter (where lead_id is null) as null_rows, count(*) as total_rows from lead_activities
union all
select 'lead_activities' as table_name, 'activity_date' as column_name, count(*) filter (where activity_date is null) as null_rows, count(*) as total_rows from lead_activities
union all
select 'product_users' as table_name, 'product_user_id' as column_name, count(*) filter (where product_user_id is null) as null_rows, count(*) as total_rows from product_users
union all
select 'product_users' as table_name, 'account_id' as column_name, count(*) filter (where account_id is null) as null_rows, count(*) as total_rows from product_users
union all
select 'product_events' as table_name, 'event_id' as column_name, count(*) filter (where event_id is null) as null_rows, count(*) as total_rows from product_events
union all
select 'product_events' as table_name, 'product_user_id' as column_name, count(*) filter (where product_user_id is null) as null_rows, count(*) as total_rows from product_events
union all
select 'product_events' as table_name, 'event_timestamp' as column_name, count(*) filter (where event_timestamp is null) as null_rows, count(*) as total_rows from product_events
