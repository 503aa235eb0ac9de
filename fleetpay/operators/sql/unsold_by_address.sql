with a as (select (epoch(max(pos_localtime_at)))::bigint as t from payments),
u as (select address, last_seen_at, case when last_seen_at > 100000000000 then last_seen_at // 1000 when last_seen_at > 0 then last_seen_at end as secs
      from units where id not in (select unit_id from vends where unit_id is not null))
select case when coalesce(address, '') = '' then '(none)' else address end as address, count(*) as units,
  max(case when last_seen_at > 100000000000 then make_timestamp(last_seen_at * 1000) when last_seen_at > 0 then make_timestamp(last_seen_at * 1000000) end) as last_seen
from u, a where secs > a.t - 30 * 86400 group by 1 order by units desc, address limit 25
