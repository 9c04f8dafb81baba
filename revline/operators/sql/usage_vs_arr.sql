-- uses: fct_product_usage
select account_segment, engagement_tier, count(distinct account_id) as accounts,
       round(avg(account_arr), 0) as avg_arr,
       round(avg(total_events), 0) as avg_events
from fct_product_usage
where account_arr > 0
group by account_segment, engagement_tier
order by account_segment, avg_arr desc
