select account_id, name, industry, abs(employee_count) as employee_count, abs(arr) as arr,
       region, owner_id, created_at
from accounts
where account_id is not null
