-- uses: fct_opportunities
select account_segment, count(distinct opp_id) as deals,
       cast(sum(case when not is_closed then amount else 0 end) as bigint) as open_pipeline,
       cast(sum(case when is_won then amount else 0 end) as bigint) as closed_won,
       avg(case when is_won then amount end) as avg_deal_size
from fct_opportunities
group by account_segment
order by open_pipeline desc nulls last
