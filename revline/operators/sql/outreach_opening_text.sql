-- uses: outreach_signals
select account_id, name,
       case when has_deal then 'I noticed ' || coalesce(name, 'None') || ' has an opportunity in '
                               || coalesce(deal_stage, 'None') || ' with ' || deal_money || ' in scope.'
            when has_usage then 'I noticed ' || coalesce(name, 'None') || ' is currently in the '
                               || coalesce(engagement_tier, 'None') || ' product usage tier with '
                               || coalesce(cast(active_users as varchar), 'None') || ' active users.'
            when has_lead then 'I saw recent engagement from ' || coalesce(lead_email, 'None') || ' around '
                               || coalesce(nullif(lead_campaign, ''), 'your marketing programs') || '.'
            else 'I was looking at ' || coalesce(name, 'None') || ' and your work in '
                 || coalesce(industry, 'None') || '.' end as opening,
       case when has_deal and deal_next_step is not null and deal_next_step != ''
                then 'The next step listed is ' || deal_next_step
                     || ', so I thought it would be useful to reconnect to discuss next steps.'
            when has_deal and coalesce(deal_buying_signals, 0) > 0
                then 'This seemed like a timely moment to followup due to previous interest in purchase.'
            when coalesce(call_risk, 0) > 0 or coalesce(call_objections, 0) > 0
                then 'I also saw some risk or objection signals in recent calls, which may be worth addressing directly.'
            when has_usage and usage_trend_pct is not null
                then 'The product usage trend also looked like a useful signal for a conversation.'
            else 'I thought there may be a useful reason to compare priorities and see where we can help.'
       end as reason
from outreach_signals
