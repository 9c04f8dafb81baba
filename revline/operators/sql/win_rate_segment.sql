-- uses: fct_opportunities
select account_segment,
       count(distinct case when is_won then opp_id end) as won,
       count(distinct case when stage = 'Closed Lost' then opp_id end) as lost,
       count(distinct case when is_closed then opp_id end) as total_closed,
       count(distinct case when is_won then opp_id end)::double
           / nullif(count(distinct case when is_closed then opp_id end), 0) as win_rate_pct
from fct_opportunities
group by account_segment
order by win_rate_pct desc nulls last
