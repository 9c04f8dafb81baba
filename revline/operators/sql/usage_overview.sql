-- uses: fct_product_usage
select count(distinct account_id) as active_accounts,
       cast(sum(total_events) as bigint) as total_events,
       cast(sum(active_users) as bigint) as total_user_months,
       round(avg(total_events), 1) as avg_events_per_account_month,
       round(avg(active_users), 1) as avg_users_per_account_month,
       round(avg(unique_features_used), 1) as avg_features_used
from fct_product_usage
