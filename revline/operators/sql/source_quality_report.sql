select rule, failures, failures != 0 as should_warn, failures != 0 as should_error
from (
select 'unique:accounts.account_id' as rule, (select count(*) from (select account_id from accounts where account_id is not null group by account_id having count(*) > 1)) as failures
union all
select 'not_null:accounts.account_id' as rule, (select count(*) from accounts where account_id is null) as failures
union all
select 'unique:stage_history.stage_history_id' as rule, (select count(*) from (select stage_history_id from stage_history where stage_history_id is not null group by stage_history_id having count(*) > 1)) as failures
union all
select 'not_null:stage_history.stage_history_id' as rule, (select count(*) from stage_history where stage_history_id is null) as failures
union all
select 'unique:contacts.contact_id' as rule, (select count(*) from (select contact_id from contacts where contact_id is not null group by contact_id having count(*) > 1)) as failures
union all
select 'not_null:contacts.contact_id' as rule, (select count(*) from contacts where contact_id is null) as failures
union all
select 'unique:contact_roles.contact_role_id' as rule, (select count(*) from (select contact_role_id from contact_roles where contact_role_id is not null group by contact_role_id having count(*) > 1)) as failures
union all
select 'not_null:contact_roles.contact_role_id' as rule, (select count(*) from contact_roles where contact_role_id is null) as failures
union all
select 'unique:leads.lead_id' as rule, (select count(*) from (select lead_id from leads where lead_id is not null group by lead_id having count(*) > 1)) as failures
union all
select 'not_null:leads.lead_id' as rule, (select count(*) from leads where lead_id is null) as failures
union all
select 'unique:calls.call_id' as rule, (select count(*) from (select call_id from calls where call_id is not null group by call_id having count(*) > 1)) as failures
union all
select 'not_null:calls.call_id' as rule, (select count(*) from calls where call_id is null) as failures
union all
select 'unique:call_trackers.tracker_id' as rule, (select count(*) from (select tracker_id from call_trackers where tracker_id is not null group by tracker_id having count(*) > 1)) as failures
union all
select 'not_null:call_trackers.tracker_id' as rule, (select count(*) from call_trackers where tracker_id is null) as failures
union all
select 'unique:campaigns.campaign_id' as rule, (select count(*) from (select campaign_id from campaigns where campaign_id is not null group by campaign_id having count(*) > 1)) as failures
union all
select 'not_null:campaigns.campaign_id' as rule, (select count(*) from campaigns where campaign_id is null) as failures
union all
select 'unique:lead_activities.activity_id' as rule, (select count(*) from (select activity_id from lead_activities where activity_id is not null group by activity_id having count(*) > 1)) as failures
union all
select 'not_null:lead_activities.activity_id' as rule, (select count(*) from lead_activities where activity_id is null) as failures
union all
select 'not_null:product_users.product_user_id' as rule, (select count(*) from product_users where product_user_id is null) as failures
union all
select 'unique:product_events.event_id' as rule, (select count(*) from (select event_id from product_events where event_id is not null group by event_id having count(*) > 1)) as failures
union all
select 'not_null:product_events.event_id' as rule, (select count(*) from product_events where event_id is null) as failures
union all
select 'relationships:opportunities.account_id' as rule, (select count(*) from opportunities x where x.account_id is not null and not exists (select 1 from accounts y where y.account_id = x.account_id)) as failures
union all
select 'relationships:contacts.account_id' as rule, (select count(*) from contacts x where x.account_id is not null and not exists (select 1 from accounts y where y.account_id = x.account_id)) as failures
union all
select 'relationships:product_users.account_id' as rule, (select count(*) from product_users x where x.account_id is not null and not exists (select 1 from accounts y where y.account_id = x.account_id)) as failures
union all
select 'relationships:call_trackers.call_id' as rule, (select count(*) from call_trackers x where x.call_id is not null and not exists (select 1 from calls y where y.call_id = x.call_id)) as failures
union all
select 'relationships:lead_activities.lead_id' as rule, (select count(*) from lead_activities x where x.lead_id is not null and not exists (select 1 from leads y where y.lead_id = x.lead_id)) as failures
) t
