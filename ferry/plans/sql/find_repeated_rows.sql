select movimientoid, count(*)::bigint as occurrences from acct_movements
group by movimientoid, cuenta, sucursal, fecha_alta, fecha_valor, importe, tipo_cambio, ano, estado, conciliado, descripcion, observaciones, firma, c_2020, ultima_modificacion, hash_legado having count(*) > 1
