with u as (select * from units where id not in (select unit_id from vends where unit_id is not null))
select case when coalesce(org_name,'') = '' then '(empty)' else org_name end as org, count(*) as silent_units,
  count(*) filter (where last_seen_at > 0) as have_last_seen, count(*) filter (where coalesce(address,'') <> '') as have_address
from u group by 1 order by silent_units desc, org asc limit 25
