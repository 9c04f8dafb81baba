select event_id, product_user_id, account_id, feature, action, event_timestamp
from product_events
where event_id is not null and product_user_id is not null
  and event_timestamp <= timestamp '2025-03-01 00:00:00'
