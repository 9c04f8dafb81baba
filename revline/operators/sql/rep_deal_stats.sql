-- uses: stg_opportunities
select owner_id,
       count(*) as total_opportunities,
       count(*) filter (where not is_closed) as open_opportunities,
       count(*) filter (where is_won) as won_deals,
       count(*) filter (where stage = 'Closed Lost') as lost_deals,
       cast(sum(case when not is_closed then amount else 0 end) as bigint) as open_pipeline,
       cast(sum(case when is_won then amount else 0 end) as bigint) as closed_won_revenue,
       cast(sum(case when forecast_category = 'Commit' then amount else 0 end) as bigint) as commit_amount,
       cast(sum(case when forecast_category = 'Best Case' then amount else 0 end) as bigint) as best_case_amount,
       avg(case when is_won then amount end) as avg_deal_size,
       coalesce((count(*) filter (where is_won))::double
                / nullif(count(*) filter (where is_closed), 0), 0.0) as win_rate_raw,
       count(distinct account_id) as accounts_worked
from stg_opportunities
group by owner_id
