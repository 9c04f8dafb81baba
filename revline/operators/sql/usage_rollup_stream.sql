-- uses: fct_product_usage
select account_id, usage_month, active_users, total_events, unique_features_used, api_events,
       report_events, dashboard_events, integration_events, automation_events, export_events,
       create_actions, view_actions
from fct_product_usage
