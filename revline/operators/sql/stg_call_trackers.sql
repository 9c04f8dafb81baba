select tracker_id, call_id, tracker_name, tracker_category, abs(mention_count) as mention_count
from call_trackers
where tracker_id is not null and call_id is not null and tracker_name is not null
