select movimientoid as "MovimientoID", cuenta as "Cuenta", sucursal as "Sucursal", fecha_alta as "Fecha Alta",
       fecha_valor as "Fecha Valor", importe as "Importe", tipo_cambio as "Tipo Cambio", ano as "AÑO",
       estado as "Estado", conciliado as "Conciliado", descripcion as "Descripción", observaciones as "Observaciones",
       firma as "Firma", c_2020 as "2020", ultima_modificacion as "Última Modificación"
from acct_movements
