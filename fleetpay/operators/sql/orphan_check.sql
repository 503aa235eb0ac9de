select 'payments.vend_id -> vends.id' as link, count(*) as child_rows,
  count(*) filter (where vend_id is null or vend_id not in (select id from vends where id is not null)) as orphan_rows,
  count(distinct vend_id) filter (where vend_id not in (select id from vends where id is not null)) as orphan_keys from payments
union all
select 'payment_cashless.payment_id -> payments.id', count(*),
  count(*) filter (where payment_id is null or payment_id not in (select id from payments where id is not null)),
  count(distinct payment_id) filter (where payment_id not in (select id from payments where id is not null)) from payment_cashless
union all
select 'vends.unit_id -> units.id', count(*),
  count(*) filter (where unit_id is null or unit_id not in (select id from units where id is not null)),
  count(distinct unit_id) filter (where unit_id not in (select id from units where id is not null)) from vends
union all
select 'modules.unit_id -> units.id', count(*),
  count(*) filter (where unit_id is null or unit_id not in (select id from units where id is not null)),
  count(distinct unit_id) filter (where unit_id not in (select id from units where id is not null)) from modules
union all
select 'module_details.module_id -> modules.id', count(*),
  count(*) filter (where module_id is null or module_id not in (select id from modules where id is not null)),
  count(distinct module_id) filter (where module_id not in (select id from modules where id is not null)) from module_details
