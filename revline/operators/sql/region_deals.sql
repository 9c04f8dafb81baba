-- uses: fct_opportunities
select region, count(distinct opp_id) as deals,
       cast(sum(case when not is_closed then amount else 0 end) as bigint) as open_pipeline,
       cast(sum(case when is_won then amount else 0 end) as bigint) as closed_won
from fct_opportunities
where region is not null
group by region
order by open_pipeline desc nulls last
