-- uses: account_month_usage
select *,
       (total_events - prev_month_events)::double / nullif(prev_month_events, 0) as usage_trend_pct
from (
    select *, lag(total_events) over (partition by account_id order by usage_month) as prev_month_events
    from account_month_usage
) m
