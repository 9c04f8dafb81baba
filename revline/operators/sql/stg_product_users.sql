select * from (
    select product_user_id, account_id,
           case when contains(email, '@') then email end as email,
           role, plan_tier, signup_date, last_active_date, is_active
    from product_users
    where product_user_id is not null and account_id is not null
) u
qualify row_number() over (
    partition by product_user_id
    order by signup_date desc nulls last, account_id nulls last, email nulls last,
             role nulls last, plan_tier nulls last, last_active_date nulls last,
             is_active nulls last) = 1
