-- uses: fct_product_usage
select engagement_tier, count(distinct account_id) as accounts,
       round(avg(total_events), 0) as avg_events,
       round(avg(active_users), 1) as avg_users,
       round(avg(unique_features_used), 1) as avg_features
from fct_product_usage
group by engagement_tier
order by case engagement_tier when 'Power User' then 0 when 'Regular' then 1
         when 'Occasional' then 2 else 3 end
