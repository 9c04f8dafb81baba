-- uses: stg_calls
select owner_id,
       count(*) as total_calls,
       count(*) filter (where disposition = 'Completed') as completed_calls,
       avg(case when disposition = 'Completed' then duration_minutes end) as avg_call_duration,
       avg(case when disposition = 'Completed' then talk_ratio_rep end) as avg_talk_ratio,
       avg(case when disposition = 'Completed' then question_count end) as avg_questions_per_call
from stg_calls
group by owner_id
