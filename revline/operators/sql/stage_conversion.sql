-- uses: stg_stage_history, stg_opportunities
select h.stage,
       count(distinct h.opp_id) as total_deals,
       count(distinct case when o.is_won then h.opp_id end) as eventually_won,
       count(distinct case when o.is_won then h.opp_id end)::double
           / nullif(count(distinct h.opp_id), 0) as pct_eventually_won
from stg_stage_history h
join stg_opportunities o on h.opp_id = o.opp_id
where h.stage not in ('Closed Won', 'Closed Lost')
group by h.stage
order by case h.stage when 'Prospecting' then 0 when 'Discovery' then 1 when 'Qualification' then 2
         when 'Proposal' then 3 when 'Negotiation' then 4 else 5 end, h.stage
