select count(*) as vends, count(*) filter (where completed) as completed, count(*) filter (where cancelled) as cancelled,
  100.0 * count(*) filter (where cancelled) / count(*) as cancelled_pct,
  count(*) filter (where completed = false and cancelled = false) as hanging from vends
