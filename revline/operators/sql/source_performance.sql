-- uses: fct_funnel
select lead_source,
       count(*) as total_leads,
       count(*) filter (where reached_mql) as mqls,
       count(*) filter (where reached_opportunity) as converted,
       count(*) filter (where reached_closed_won) as won,
       cast(coalesce(sum(case when reached_closed_won then opp_amount end), 0) as bigint) as won_revenue,
       (count(*) filter (where reached_opportunity))::double / nullif(count(*), 0) as conversion_rate_pct
from fct_funnel
where lead_source is not null
group by lead_source
order by total_leads desc
