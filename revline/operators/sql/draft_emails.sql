-- uses: outreach_opening_text
select account_id,
       case when name is null or name = '' then 'No information found about this account/prospect'
            else 'Hello, ' || chr(10) || chr(10) || 'I hope you''re doing well.' || chr(10) || chr(10)
                 || opening || chr(10) || chr(10) || reason || chr(10) || chr(10)
                 || 'Would it be worth finding a few minutes this week to compare priorities and see if there is a useful next step?'
                 || chr(10) || chr(10) || 'Best,' || chr(10) || '<Name>' || chr(10) end as email_text
from outreach_opening_text
