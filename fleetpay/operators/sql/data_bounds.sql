select min(pos_localtime_at::date) as first_day, max(pos_localtime_at::date) as last_day,
  min(pos_localtime_at) as first_at, max(pos_localtime_at) as last_at
from payments
