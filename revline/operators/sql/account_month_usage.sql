-- uses: stg_product_events
select account_id, date_trunc('month', event_timestamp)::date as usage_month,
       count(distinct product_user_id) as active_users,
       count(*) as total_events,
       count(distinct feature) as unique_features_used,
       count(*) filter (where feature = 'API') as api_events,
       count(*) filter (where feature = 'Reports') as report_events,
       count(*) filter (where feature = 'Dashboard Builder') as dashboard_events,
       count(*) filter (where feature = 'Integrations') as integration_events,
       count(*) filter (where feature = 'Workflow Automation') as automation_events,
       count(*) filter (where feature = 'Data Export') as export_events,
       count(*) filter (where action = 'create') as create_actions,
       count(*) filter (where action = 'view') as view_actions
from stg_product_events
group by 1, 2
