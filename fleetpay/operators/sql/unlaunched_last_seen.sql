with u as (select * from units where id not in (select unit_id from vends where unit_id is not null)),
s as (select case when last_seen_at > 100000000000 then last_seen_at // 1000 when last_seen_at > 0 then last_seen_at end as secs from u)
select coalesce(strftime(date '1970-01-01' + (secs // 86400)::int, '%Y-%m'), '(none)') as month, count(*) as units from s group by 1
