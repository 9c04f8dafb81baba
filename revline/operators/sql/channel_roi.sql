-- uses: fct_funnel
select first_campaign_channel as channel,
       count(distinct lead_id) as leads_touched,
       count(*) filter (where reached_opportunity) as conversions,
       cast(coalesce(sum(case when reached_closed_won then opp_amount end), 0) as bigint) as revenue_influenced,
       (count(*) filter (where reached_opportunity))::double / nullif(count(distinct lead_id), 0) as conversion_rate_pct
from fct_funnel
where first_campaign_channel is not null
group by first_campaign_channel
order by revenue_influenced desc
