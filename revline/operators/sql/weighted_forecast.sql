-- uses: fct_opportunities
select forecast_category,
       cast(sum(amount) as bigint) as unweighted,
       cast(sum(amount * case forecast_category when 'Commit' then 0.90 when 'Best Case' then 0.50
                              when 'Pipeline' then 0.20 else 0.00 end) as decimal(38, 2)) as weighted
from fct_opportunities
where not is_closed
group by forecast_category
order by case forecast_category when 'Commit' then 0 when 'Best Case' then 1 when 'Pipeline' then 2
         else 3 end, forecast_category
