-- uses: funnel_counts
select total_leads, mqls, sqls, opportunities, closed_won,
       mqls::double / nullif(total_leads, 0) as lead_to_mql_pct,
       sqls::double / nullif(mqls, 0) as mql_to_sql_pct,
       opportunities::double / nullif(sqls, 0) as sql_to_opp_pct,
       closed_won::double / nullif(opportunities, 0) as opp_to_won_pct
from funnel_counts
