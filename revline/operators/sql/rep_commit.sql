-- uses: dim_reps
select rep_name, commit_amount, best_case_amount, open_pipeline, closed_won_revenue
from dim_reps
where commit_amount > 0 or best_case_amount > 0
order by commit_amount desc
