with a as (select (epoch(max(pos_localtime_at)))::bigint as t from payments),
u as (select case when last_seen_at > 100000000000 then last_seen_at // 1000 when last_seen_at > 0 then last_seen_at end as secs
      from units where id not in (select unit_id from vends where unit_id is not null))
select count(*) filter (where secs > a.t - 7 * 86400) as seen_7d, count(*) filter (where secs > a.t - 30 * 86400) as seen_30d, count(*) as total from u, a
