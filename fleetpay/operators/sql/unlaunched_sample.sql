with u as (select * from units where id not in (select unit_id from vends where unit_id is not null))
select id, sn, org_name as org, location_name as location, address, case when last_seen_at > 100000000000 then make_timestamp(last_seen_at * 1000) when last_seen_at > 0 then make_timestamp(last_seen_at * 1000000) end as last_seen
from u order by last_seen desc nulls last, id limit 25
