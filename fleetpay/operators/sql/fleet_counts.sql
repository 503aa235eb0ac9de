select (select count(*) from units) as units_total,
  (select count(distinct unit_id) from vends) as units_with_sales,
  (select count(*) from orgs) as orgs,
  (select string_agg(currency, ', ' order by currency) from (select distinct currency from vends where currency is not null)) as currencies
