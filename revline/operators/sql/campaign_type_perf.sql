-- uses: fct_funnel
select first_campaign_type as campaign_type,
       count(distinct lead_id) as leads,
       count(*) filter (where reached_mql) as mqls,
       count(*) filter (where reached_opportunity) as converted,
       cast(coalesce(sum(case when reached_closed_won then opp_amount end), 0) as bigint) as revenue
from fct_funnel
where first_campaign_type is not null
group by first_campaign_type
order by revenue desc
