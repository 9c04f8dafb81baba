select contact_id, account_id, first_name, last_name,
       case when contains(email, '@') then email end as email,
       phone, title, role, created_at
from contacts
where contact_id is not null and account_id is not null
