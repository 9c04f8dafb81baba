-- uses: fct_calls
select account_id,
       row_number() over (partition by account_id order by call_date desc, call_id) as position,
       call_date, call_type, duration_minutes, next_steps_mentioned, buying_signal_mentions,
       risk_mentions, objection_mentions, competitor_mentions, pricing_mentions
from fct_calls
where account_id is not null
