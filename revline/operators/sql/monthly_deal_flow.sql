-- uses: fct_opportunities
select date_trunc('month', created_date)::date as month,
       cast(sum(case when not is_closed then amount else 0 end) as bigint) as pipeline_created,
       cast(sum(case when is_won then amount else 0 end) as bigint) as closed_won,
       count(distinct opp_id) as deals_created
from fct_opportunities
group by 1
order by 1
