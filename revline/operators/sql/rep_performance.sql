-- uses: dim_reps
select rep_name, closed_won_revenue, open_pipeline, commit_amount, best_case_amount, won_deals,
       win_rate, avg_deal_size, total_calls, completed_calls
from dim_reps
order by closed_won_revenue desc
