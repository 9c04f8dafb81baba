-- uses: stg_product_events, stg_accounts
select m.account_id, a.name as account_name, a.industry, a.arr as account_arr,
       case when a.employee_count <= 200 then 'SMB'
            when a.employee_count <= 2000 then 'Mid-Market'
            else 'Enterprise' end as account_segment,
       m.usage_month, m.active_users, m.total_events, m.unique_features_used,
       m.api_events, m.report_events, m.dashboard_events, m.integration_events,
       m.automation_events, m.export_events, m.create_actions, m.view_actions,
       m.prev_month_events,
       (m.total_events - m.prev_month_events)::double / nullif(m.prev_month_events, 0) as usage_trend_pct,
       case when m.total_events >= 100 and m.unique_features_used >= 5 then 'Power User'
            when m.total_events >= 30 then 'Regular'
            when m.total_events >= 5 then 'Occasional'
            else 'Rare' end as engagement_tier
from (
    select *, lag(total_events) over (partition by account_id order by usage_month) as prev_month_events
    from (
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
    ) g
) m
left join stg_accounts a on m.account_id = a.account_id
