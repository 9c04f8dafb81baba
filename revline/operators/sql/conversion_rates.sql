-- uses: funnel_counts
select stage, conversion_rate from (
    select 0 as step, 'Lead → MQL' as stage, round(mqls::double / nullif(total_leads, 0) * 100, 1) as conversion_rate from funnel_counts
    union all
    select 1, 'MQL → SQL', round(sqls::double / nullif(mqls, 0) * 100, 1) from funnel_counts
    union all
    select 2, 'SQL → Opp', round(opportunities::double / nullif(sqls, 0) * 100, 1) from funnel_counts
    union all
    select 3, 'Opp → Won', round(closed_won::double / nullif(opportunities, 0) * 100, 1) from funnel_counts
) s
order by step
