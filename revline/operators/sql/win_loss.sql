-- uses: fct_opportunities
select case when is_won then 'Won' when stage = 'Closed Lost' then 'Lost' else 'Open' end as outcome,
       count(distinct opp_id) as deal_count,
       cast(sum(amount) as bigint) as total_amount,
       avg(amount) as avg_deal_size,
       avg(cycle_days) as avg_cycle_days,
       avg(total_calls) as avg_calls_per_deal
from fct_opportunities
group by 1
order by total_amount desc nulls last
