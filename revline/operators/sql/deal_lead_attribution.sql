-- uses: stg_leads
select converted_opp_id as opp_id,
       min(lead_id) as attributed_lead_id,
       min(source collate "binary") as attributed_lead_source
from stg_leads
where converted_opp_id is not null
group by converted_opp_id
