-- uses: fct_opportunities
select forecast_category, count(distinct opp_id) as deal_count,
       cast(sum(amount) as bigint) as total_amount, avg(amount) as avg_deal_size
from fct_opportunities
where not is_closed or forecast_category = 'Closed'
group by forecast_category
order by case forecast_category when 'Closed' then 0 when 'Commit' then 1 when 'Best Case' then 2
         when 'Pipeline' then 3 when 'Omitted' then 4 else 5 end, forecast_category
