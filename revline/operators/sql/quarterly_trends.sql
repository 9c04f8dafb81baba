-- uses: fct_opportunities
select date_trunc('quarter', close_date)::date as quarter,
       cast(sum(case when is_won then amount else 0 end) as bigint) as closed_won,
       cast(sum(case when not is_closed then amount else 0 end) as bigint) as still_open,
       cast(sum(case when stage = 'Closed Lost' then amount else 0 end) as bigint) as closed_lost,
       count(distinct case when is_won then opp_id end) as won_count
from fct_opportunities
group by 1
order by 1
