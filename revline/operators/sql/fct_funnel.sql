-- uses: stg_leads, lead_engagement, first_touch, stg_opportunities
select l.lead_id, l.first_name, l.last_name, l.email, l.company, l.source as lead_source,
       l.status as lead_status, l.score as lead_score, l.created_at as lead_created_at,
       l.converted_opp_id, l.converted_account_id, l.converted_date,
       l.converted_opp_id is not null as is_converted,
       coalesce(e.total_activities, 0) as total_activities,
       coalesce(e.campaigns_touched, 0) as campaigns_touched,
       e.first_activity_date, e.last_activity_date,
       coalesce(e.form_fills, 0) as form_fills,
       coalesce(e.email_clicks, 0) as email_clicks,
       coalesce(e.webinars_attended, 0) as webinars_attended,
       coalesce(e.content_downloads, 0) as content_downloads,
       f.first_campaign_id, f.first_campaign_name, f.first_campaign_channel,
       f.first_campaign_type, f.first_campaign_cost,
       o.stage as opp_stage, o.amount as opp_amount, o.is_won as opp_is_won,
       o.is_closed as opp_is_closed, o.close_date as opp_close_date,
       o.created_date as opp_created_date,
       coalesce(l.status in ('MQL', 'SQL', 'Converted'), false) as reached_mql,
       coalesce(l.status in ('SQL', 'Converted'), false) as reached_sql,
       l.converted_opp_id is not null as reached_opportunity,
       coalesce(o.is_won, false) as reached_closed_won
from stg_leads l
left join lead_engagement e on l.lead_id = e.lead_id
left join first_touch f on l.lead_id = f.lead_id
left join stg_opportunities o on l.converted_opp_id = o.opp_id
