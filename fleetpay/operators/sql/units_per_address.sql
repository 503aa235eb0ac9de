with w as (select address from units where id in (select unit_id from vends) and coalesce(address, '') <> ''),
a as (select address, count(*) as n from w group by address)
select case when n = 1 then 'a' when n <= 3 then 'b' when n <= 10 then 'c' else 'd' end as kind, count(*) as addresses, sum(n) as units
from a group by 1
