-- uses: fct_opportunities
select lead_source,
       count(distinct opp_id) as deals,
       count(distinct case when is_won then opp_id end) as won,
       cast(sum(case when is_won then amount else 0 end) as bigint) as won_revenue,
       count(distinct case when is_won then opp_id end)::double
           / nullif(count(distinct case when is_closed then opp_id end), 0) as win_rate_pct,
       avg(case when is_won then cycle_days end) as avg_cycle_days
from fct_opportunities
where lead_source is not null
group by lead_source
order by won_revenue desc nulls last
