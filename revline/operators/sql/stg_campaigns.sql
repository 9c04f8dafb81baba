select campaign_id, name, channel, type, status, abs(cost) as cost, start_date, end_date,
       created_at
from campaigns
where campaign_id is not null
