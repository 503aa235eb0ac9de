with t as (
  select 'payments' as table_name, 'pos_localtime_at' as column_name, pos_localtime_at as t from payments
  union all select 'payments', 'synced_at', timezone('UTC', synced_at) from payments
  union all select 'orgs', 'created_at', timezone('UTC', created_at) from orgs
  union all select 'units', 'last_seen_at', case when last_seen_at > 100000000000 then make_timestamp(last_seen_at * 1000) when last_seen_at > 0 then make_timestamp(last_seen_at * 1000000) end from units
  union all select 'modules', 'status_changed_at', case when status_changed_at > 100000000000 then make_timestamp(status_changed_at * 1000) when status_changed_at > 0 then make_timestamp(status_changed_at * 1000000) end from modules)
select table_name, column_name, count(*) as rows, count(*) filter (where t is null) as nulls, min(t) as min_ts, max(t) as max_ts
from t group by 1, 2
