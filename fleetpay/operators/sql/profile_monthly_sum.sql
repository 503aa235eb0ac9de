select strftime(pos_localtime_at, '%Y-%m') as month, count(*) as cnt,
  sum(coalesce(cash_amount, 0) + coalesce(cashless_amount, 0)) as total,
  avg(coalesce(cash_amount, 0) + coalesce(cashless_amount, 0))::double as avg
from payments where pos_localtime_at is not null group by 1 order by month desc limit 18
