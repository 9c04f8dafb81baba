-- uses: fct_product_usage
select account_segment, count(distinct account_id) as accounts,
       round(avg(total_events), 0) as avg_events,
       round(avg(active_users), 1) as avg_users,
       round(avg(unique_features_used), 1) as avg_features,
       cast(sum(api_events) as bigint) as total_api_events,
       cast(sum(automation_events) as bigint) as total_automation_events
from fct_product_usage
group by account_segment
order by avg_events desc
