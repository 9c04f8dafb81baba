-- uses: fct_opportunities
select count(distinct opp_id) as total_opportunities,
       count(distinct case when not is_closed then opp_id end) as open_deals,
       count(distinct case when is_won then opp_id end) as won_deals,
       cast(sum(case when not is_closed then amount else 0 end) as bigint) as open_pipeline,
       cast(sum(case when is_won then amount else 0 end) as bigint) as closed_won_revenue,
       avg(case when is_won then amount end) as avg_won_deal_size,
       avg(case when is_won then cycle_days end) as avg_sales_cycle_days
from fct_opportunities
