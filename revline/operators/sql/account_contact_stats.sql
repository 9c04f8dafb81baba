-- uses: stg_contacts
select account_id,
       count(*) as contact_count,
       count(*) filter (where role = 'Champion') as champion_count,
       count(*) filter (where role = 'Economic Buyer') as economic_buyer_count
from stg_contacts
group by account_id
