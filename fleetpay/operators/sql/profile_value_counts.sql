with v as (
  select 'payments' as table_name, 'approved' as column_name, approved::varchar as value from payments
  union all select 'payment_cashless', 'response_code', response_code from payment_cashless
  union all select 'payment_cashless', 'application_label', application_label from payment_cashless
  union all select 'payment_cashless', 'pos_entry_mode', pos_entry_mode from payment_cashless
  union all select 'vends', 'organization_name', organization_name from vends
  union all select 'vends', 'currency', currency from vends
  union all select 'vends', 'completed', completed::varchar from vends
  union all select 'vends', 'cancelled', cancelled::varchar from vends
  union all select 'units', 'city', city from units
  union all select 'units', 'region', region from units
  union all select 'units', 'country', country from units
  union all select 'units', 'tz', tz from units
  union all select 'modules', 'status', status from modules
  union all select 'modules', 'module_key', module_key from modules
  union all select 'modules', 'visibility', visibility from modules
  union all select 'modules', 'source', source from modules),
g as (select table_name, column_name, value, count(*) as cnt from v group by all)
select table_name, column_name, rank::int as rank, value, cnt from (
  select *, row_number() over (partition by table_name, column_name order by cnt desc, value asc nulls first) as rank from g) where rank <= 15
