-- uses: fct_product_usage
select feature, events from (
    select 'Dashboard Builder' as feature, cast(sum(dashboard_events) as bigint) as events from fct_product_usage
    union all select 'Reports', cast(sum(report_events) as bigint) from fct_product_usage
    union all select 'API', cast(sum(api_events) as bigint) from fct_product_usage
    union all select 'Integrations', cast(sum(integration_events) as bigint) from fct_product_usage
    union all select 'Workflow Automation', cast(sum(automation_events) as bigint) from fct_product_usage
    union all select 'Data Export', cast(sum(export_events) as bigint) from fct_product_usage
) f
order by events desc nulls last
