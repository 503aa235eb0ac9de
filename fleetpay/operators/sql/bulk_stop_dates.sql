with s as (select sn, case when last_seen_at > 100000000000 then last_seen_at // 1000 when last_seen_at > 0 then last_seen_at end as secs from units)
select date '1970-01-01' + (secs // 86400)::int as day, count(*) as units, count(distinct sn) as distinct_sn from s group by 1
