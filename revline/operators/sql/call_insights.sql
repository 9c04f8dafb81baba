-- uses: fct_opportunities
select case when is_won then 'Won' else 'Lost' end as outcome,
       avg(total_calls) as avg_calls,
       avg(total_call_minutes) as avg_total_minutes,
       avg(avg_talk_ratio) as avg_rep_talk_ratio,
       avg(avg_questions_per_call) as avg_questions,
       avg(calls_with_next_steps) as avg_next_steps_calls,
       avg(competitor_mentions) as avg_competitor_mentions,
       avg(pricing_mentions) as avg_pricing_mentions,
       avg(risk_mentions) as avg_risk_mentions
from fct_opportunities
where is_closed
group by 1
