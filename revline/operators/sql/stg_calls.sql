select call_id, opp_id, owner_id, call_date, abs(duration_minutes) as duration_minutes,
       direction, call_type, disposition, num_participants,
       case when talk_ratio_rep > 1 then 1.0 when talk_ratio_rep < 0 then 0.0
            else talk_ratio_rep end as talk_ratio_rep,
       abs(longest_monologue_sec) as longest_monologue_sec, question_count,
       next_steps_mentioned
from calls
where call_id is not null and call_date <= timestamp '2025-03-01 00:00:00'
