select activity_id, lead_id, campaign_id, activity_type, activity_date, utm_source
from lead_activities
where activity_id is not null and lead_id is not null
  and activity_date <= timestamp '2025-03-01 00:00:00'
