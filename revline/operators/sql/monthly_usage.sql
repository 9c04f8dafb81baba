-- uses: fct_product_usage
select usage_month, count(distinct account_id) as active_accounts,
       cast(sum(active_users) as bigint) as active_users,
       cast(sum(total_events) as bigint) as total_events
from fct_product_usage
group by usage_month
order by usage_month
