-- uses: fct_opportunities
select account_id,
       row_number() over (partition by account_id
                          order by case when is_closed = false then 0 when is_closed then 1 else 2 end,
                                   close_date desc nulls last, opp_id) as position,
       opp_name, stage, amount, close_date, forecast_category, next_step, competitor, loss_reason,
       total_calls, buying_signal_mentions, risk_mentions, objection_mentions, pricing_mentions
from fct_opportunities
where account_id is not null
