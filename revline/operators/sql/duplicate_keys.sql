select 'accounts' as table_name, cast(account_id as bigint) as unique_field, count(*) as n_records
from accounts where account_id is not null group by account_id having count(*) > 1
union all
select 'opportunities' as table_name, cast(opp_id as bigint) as unique_field, count(*) as n_records
from opportunities where opp_id is not null group by opp_id having count(*) > 1
union all
select 'stage_history' as table_name, cast(stage_history_id as bigint) as unique_field, count(*) as n_records
from stage_history where stage_history_id is not null group by stage_history_id having count(*) > 1
union all
select 'contacts' as table_name, cast(contact_id as bigint) as unique_field, count(*) as n_records
from contacts where contact_id is not null group by contact_id having count(*) > 1
union all
select 'contact_roles' as table_name, cast(contact_role_id as bigint) as unique_field, count(*) as n_records
from contact_roles where contact_role_id is not null group by contact_role_id having count(*) > 1
union all
select 'leads' as table_name, cast(lead_id as bigint) as unique_field, count(*) as n_records
from leads where lead_id is not null group by lead_id having count(*) > 1
union all
select 'calls' as table_name, cast(call_id as bigint) as unique_field, count(*) as n_records
from calls where call_id is not null group by call_id having count(*) > 1
union all
select 'call_trackers' as table_name, cast(tracker_id as bigint) as unique_field, count(*) as n_records
from call_trackers where tracker_id is not null group by tracker_id having count(*) > 1
union all
select 'campaigns' as table_name, cast(campaign_id as bigint) as unique_field, count(*) as n_records
from campaigns where campaign_id is not null group by campaign_id having count(*) > 1
union all
select 'lead_activities' as table_name, cast(activity_id as bigint) as unique_field, count(*) as n_records
from lead_activities where activity_id is not null group by activity_id having count(*) > 1
union all
select 'product_users' as table_name, cast(product_user_id as bigint) as unique_field, count(*) as n_records
from product_users where product_user_id is not null group by product_user_id having count(*) > 1
union all
select 'product_events' as table_name, cast(event_id as bigint) as unique_field, count(*) as n_records
from product_events where event_id is not null group by event_id having count(*) > 1
