-- uses: stg_opportunities
select opp_id,
       case when amount is null then 'unknown' else '$' || format('{:,}', trunc(amount)::bigint) end as amount_text
from stg_opportunities
