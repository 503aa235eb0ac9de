with a as (select max(pos_localtime_at) as t from payments),
active as (select distinct v.unit_id from payments p join vends v on v.id = p.vend_id, a
           where p.pos_localtime_at > a.t - interval 30 day),
u as (select distinct id from units where id is not null)
select count(*) filter (where id not in (select unit_id from active where unit_id is not null)) as silent_units,
       count(*) as units_total from u
