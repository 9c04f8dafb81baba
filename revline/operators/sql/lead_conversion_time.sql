-- uses: stg_leads
select source as lead_source,
       count(*) as leads,
       count(*) filter (where converted_opp_id is not null) as converted_leads,
       (count(*) filter (where converted_opp_id is not null))::double / nullif(count(*), 0) as conversion_rate,
       avg(case when converted_opp_id is not null then datediff('day', created_at::date, converted_date) end) as avg_days_to_convert,
       min(case when converted_opp_id is not null then datediff('day', created_at::date, converted_date) end) as min_days_to_convert,
       max(case when converted_opp_id is not null then datediff('day', created_at::date, converted_date) end) as max_days_to_convert
from stg_leads
group by source
