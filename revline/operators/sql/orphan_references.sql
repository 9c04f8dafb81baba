select 'opportunities.account_id->accounts.account_id' as relationship, cast(x.account_id as bigint) as from_field
from opportunities x where x.account_id is not null and not exists (select 1 from accounts y where y.account_id = x.account_id)
union all
select 'contacts.account_id->accounts.account_id' as relationship, cast(x.account_id as bigint) as from_field
from contacts x where x.account_id is not null and not exists (select 1 from accounts y where y.account_id = x.account_id)
union all
select 'product_users.account_id->accounts.account_id' as relationship, cast(x.account_id as bigint) as from_field
from product_users x where x.account_id is not null and not exists (select 1 from accounts y where y.account_id = x.account_id)
union all
select 'call_trackers.call_id->calls.call_id' as relationship, cast(x.call_id as bigint) as from_field
from call_trackers x where x.call_id is not null and not exists (select 1 from calls y where y.call_id = x.call_id)
union all
select 'lead_activities.lead_id->leads.lead_id' as relationship, cast(x.lead_id as bigint) as from_field
from lead_activities x where x.lead_id is not null and not exists (select 1 from leads y where y.lead_id = x.lead_id)
union all
select 'calls.opp_id->opportunities.opp_id' as relationship, cast(x.opp_id as bigint) as from_field
from calls x where x.opp_id is not null and not exists (select 1 from opportunities y where y.opp_id = x.opp_id)
