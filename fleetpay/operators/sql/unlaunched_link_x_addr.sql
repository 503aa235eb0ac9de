with a as (select (epoch(max(pos_localtime_at)))::bigint as t from payments),
u as (select *, case when last_seen_at > 100000000000 then last_seen_at // 1000 when last_seen_at > 0 then last_seen_at end as secs
      from units where id not in (select unit_id from vends where unit_id is not null))
select case when coalesce(secs > a.t - 7 * 86400, false) then 'online' else 'silent' end as link,
  coalesce(address, '') <> '' as has_address, count(*) as units
from u, a group by 1, 2
