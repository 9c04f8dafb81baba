-- uses: fct_opportunities
select opp_name, account_name, account_segment, stage, amount, close_date, total_calls,
       competitor, cycle_days
from fct_opportunities
where account_segment like '%'
order by amount desc nulls last, opp_id
limit 50
