-- uses: fct_funnel
select date_trunc('month', lead_created_at)::date as month,
       count(*) as new_leads,
       count(*) filter (where reached_mql) as mqls,
       count(*) filter (where reached_opportunity) as converted
from fct_funnel
group by 1
order by 1 nulls last
