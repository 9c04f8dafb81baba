-- uses: fct_opportunities
select stage, count(distinct opp_id) as deal_count, cast(sum(amount) as bigint) as total_amount
from fct_opportunities
where not is_closed
group by stage
order by case stage when 'Prospecting' then 0 when 'Discovery' then 1 when 'Qualification' then 2
         when 'Proposal' then 3 when 'Negotiation' then 4 else 5 end, stage
