-- uses: fct_funnel
select engagement_bucket, lead_count, converted,
       converted::double / nullif(lead_count, 0) as conversion_rate_pct
from (
    select case when total_activities = 0 then '0 activities'
                when total_activities between 1 and 3 then '1-3 activities'
                when total_activities between 4 and 7 then '4-7 activities'
                when total_activities between 8 and 15 then '8-15 activities'
                else '15+ activities' end as engagement_bucket,
           count(*) as lead_count,
           count(*) filter (where reached_opportunity) as converted
    from fct_funnel
    group by 1
) b
order by case engagement_bucket when '0 activities' then 0 when '1-3 activities' then 1
         when '4-7 activities' then 2 when '8-15 activities' then 3 else 4 end
