-- uses: fct_funnel
select count(*) as total_leads,
       count(*) filter (where reached_mql) as mqls,
       count(*) filter (where reached_sql) as sqls,
       count(*) filter (where reached_opportunity) as opportunities,
       count(*) filter (where reached_closed_won) as closed_won
from fct_funnel
