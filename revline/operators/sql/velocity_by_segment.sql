-- uses: fct_opportunities
select account_segment,
       avg(case when is_won then cycle_days end) as avg_won_cycle_days,
       avg(case when stage = 'Closed Lost' then cycle_days end) as avg_lost_cycle_days,
       avg(case when is_won then amount end) as avg_won_amount
from fct_opportunities
where is_closed
group by account_segment
order by avg_won_cycle_days asc nulls last
