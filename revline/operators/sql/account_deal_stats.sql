-- uses: stg_opportunities
select account_id,
       count(*) as total_opportunities,
       count(*) filter (where not is_closed) as open_opportunities,
       count(*) filter (where is_won) as won_opportunities,
       count(*) filter (where stage = 'Closed Lost') as lost_opportunities,
       cast(sum(case when not is_closed then amount else 0 end) as bigint) as open_pipeline,
       cast(sum(case when is_won then amount else 0 end) as bigint) as closed_won_revenue,
       avg(case when is_won then amount end) as avg_won_deal_size,
       min(created_date) as first_opp_date,
       max(created_date) as last_opp_date
from stg_opportunities
group by account_id
