-- uses: stg_stage_history
select stage,
       count(*) as visits,
       count(distinct opp_id) as deals,
       count(*) filter (where exited_at is not null) as completed_visits,
       count(*) filter (where exited_at is null) as open_visits,
       avg(days_in_stage) as avg_days_in_stage,
       max(days_in_stage) as max_days_in_stage
from stg_stage_history
group by stage
