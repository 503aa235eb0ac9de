with a as (select (epoch(max(pos_localtime_at)))::bigint as t from payments),
u as (select *, case when last_seen_at > 100000000000 then last_seen_at // 1000 when last_seen_at > 0 then last_seen_at end as secs
      from units where id not in (select unit_id from vends where unit_id is not null))
select id, sn, org_name as org, location_name as location, city, address,
  case when last_seen_at > 100000000000 then make_timestamp(last_seen_at * 1000) when last_seen_at > 0 then make_timestamp(last_seen_at * 1000000) end as last_seen
from u, a where secs > a.t - 7 * 86400 and coalesce(address, '') <> '' order by last_seen desc, id limit 40
