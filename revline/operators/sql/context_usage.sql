-- uses: fct_product_usage
select account_id, usage_month, active_users, total_events, unique_features_used,
       usage_trend_pct, engagement_tier, api_events, dashboard_events, integration_events,
       automation_events
from fct_product_usage
where account_id is not null
qualify row_number() over (partition by account_id order by usage_month desc) = 1
