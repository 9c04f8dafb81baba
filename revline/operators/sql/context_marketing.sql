-- uses: fct_funnel
select converted_account_id as account_id,
       row_number() over (partition by converted_account_id
                          order by lead_score desc nulls last, lead_id) as position,
       first_name, last_name, email, lead_source, lead_status, lead_score, total_activities,
       campaigns_touched, email_clicks, webinars_attended, content_downloads,
       first_campaign_name, first_campaign_channel
from fct_funnel
where converted_account_id is not null
