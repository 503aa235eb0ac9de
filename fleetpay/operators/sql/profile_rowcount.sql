select 'payments' as table_name, count(*) as rows from payments
union all select 'payment_cashless', count(*) from payment_cashless
union all select 'vends', count(*) from vends
union all select 'units', count(*) from units
union all select 'orgs', count(*) from orgs
union all select 'modules', count(*) from modules
union all select 'module_details', count(*) from module_details
