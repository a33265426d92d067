with s as (select distinct on (movimientoid) * from acct_movements), c as (select distinct on (movimientoid) * from pub_movements),
     j as (select s.movimientoid as id, unnest([
       {'k': 'cuenta', 'd': s.cuenta is distinct from c.cuenta}, {'k': 'sucursal', 'd': s.sucursal is distinct from c.sucursal},
       {'k': 'fecha_alta', 'd': s.fecha_alta is distinct from c.fecha_alta}, {'k': 'fecha_valor', 'd': s.fecha_valor is distinct from c.fecha_valor},
       {'k': 'importe', 'd': s.importe is distinct from c.importe}, {'k': 'tipo_cambio', 'd': s.tipo_cambio is distinct from c.tipo_cambio::double},
       {'k': 'ano', 'd': s.ano is distinct from c.ano}, {'k': 'estado', 'd': s.estado is distinct from c.estado},
       {'k': 'conciliado', 'd': s.conciliado is distinct from c.conciliado}, {'k': 'descripcion', 'd': s.descripcion is distinct from c.descripcion},
       {'k': 'observaciones', 'd': s.observaciones is distinct from c.observaciones}, {'k': 'firma', 'd': s.firma is distinct from c.firma},
       {'k': 'c_2020', 'd': s.c_2020 is distinct from c.c_2020}, {'k': 'ultima_modificacion', 'd': s.ultima_modificacion is distinct from c.ultima_modificacion}]) as x
       from s join c using (movimientoid))
select x.k as column_name, count(*) as compared_ids, count(*) filter (where x.d) as different_ids, min(id) filter (where x.d) as first_different_id from j group by 1
