-- uses: stg_lead_activities, stg_campaigns
select lead_id, first_campaign_id, first_campaign_name, first_campaign_channel,
       first_campaign_type, first_campaign_cost
from (
    select a.lead_id, a.campaign_id as first_campaign_id, c.name as first_campaign_name,
           c.channel as first_campaign_channel, c.type as first_campaign_type,
           abs(c.cost) as first_campaign_cost,
           row_number() over (partition by a.lead_id order by a.activity_date, a.activity_id) as rn
    from stg_lead_activities a
    join stg_campaigns c on a.campaign_id = c.campaign_id
    where a.campaign_id is not null
) f
where rn = 1
