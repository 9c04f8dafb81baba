-- uses: fct_opportunities
select loss_reason, count(*) as deal_count, cast(sum(amount) as bigint) as total_amount_lost,
       avg(amount) as avg_deal_size
from fct_opportunities
where stage = 'Closed Lost' and loss_reason is not null
group by loss_reason
order by deal_count desc
