-- uses: dim_accounts
select account_id, name, industry, employee_count, arr, region, segment, total_opportunities,
       open_opportunities, won_opportunities, lost_opportunities, open_pipeline,
       closed_won_revenue, contact_count, champion_count, economic_buyer_count
from dim_accounts
