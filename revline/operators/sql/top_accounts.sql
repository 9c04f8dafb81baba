-- uses: fct_product_usage
select account_name, account_segment, account_arr,
       cast(sum(total_events) as bigint) as total_events,
       max(active_users) as peak_users,
       round(avg(unique_features_used), 0) as avg_features,
       max(engagement_tier collate "binary") as latest_tier
from fct_product_usage
where account_name is not null
group by account_name, account_segment, account_arr
order by total_events desc, account_name nulls last, account_segment nulls last, account_arr nulls last
limit 25
