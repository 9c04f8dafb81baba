select lead_id, first_name, last_name,
       case when contains(email, '@') then email end as email,
       company, source, status, abs(score) as score, converted_opp_id, converted_account_id,
       converted_date, created_at
from leads
where lead_id is not null
