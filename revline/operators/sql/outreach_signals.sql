-- uses: dim_accounts, context_opportunities, context_calls, context_marketing, context_usage
select a.account_id, a.name, a.industry,
       d.account_id is not null as has_deal, d.stage as deal_stage,
       case when d.amount is null then 'unknown' else '$' || format('{:,}', trunc(d.amount)::bigint) end as deal_money,
       d.next_step as deal_next_step, d.buying_signal_mentions as deal_buying_signals,
       c.risk_mentions as call_risk, c.objection_mentions as call_objections,
       l.account_id is not null as has_lead, l.email as lead_email,
       l.first_campaign_name as lead_campaign,
       u.account_id is not null as has_usage, u.engagement_tier, u.active_users, u.usage_trend_pct
from dim_accounts a
left join (select * from context_opportunities where position = 1) d on a.account_id = d.account_id
left join (select * from context_calls where position = 1) c on a.account_id = c.account_id
left join (select * from context_marketing where position = 1) l on a.account_id = l.account_id
left join context_usage u on a.account_id = u.account_id
