with req as (
  select distinct column_name, ordinal_position from src_columns
  where table_schema = 'Contabilidad' and table_name = 'Movimientos' and is_nullable = 'NO'),
counts as (unpivot (select count(*) filter (where movimientoid is null) as c1, count(*) filter (where cuenta is null) as c2, count(*) filter (where sucursal is null) as c3, count(*) filter (where fecha_alta is null) as c4, count(*) filter (where fecha_valor is null) as c5, count(*) filter (where importe is null) as c6, count(*) filter (where tipo_cambio is null) as c7, count(*) filter (where ano is null) as c8, count(*) filter (where estado is null) as c9, count(*) filter (where conciliado is null) as c10, count(*) filter (where descripcion is null) as c11, count(*) filter (where observaciones is null) as c12, count(*) filter (where firma is null) as c13, count(*) filter (where c_2020 is null) as c14, count(*) filter (where ultima_modificacion is null) as c15, count(*) filter (where hash_legado is null) as c16 from acct_movements) on columns(*) into name pos value null_rows)
select r.column_name, c.null_rows::bigint as null_rows from req r join counts c on c.pos = 'c' || r.ordinal_position
