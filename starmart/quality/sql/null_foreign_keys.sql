SELECT nullif(count(*), 0) - count(fecha_key) AS nulos_fecha_key,
       nullif(count(*), 0) - count(hora_key) AS nulos_hora_key,
       nullif(count(*), 0) - count(producto_key) AS nulos_producto_key,
       nullif(count(*), 0) - count(cliente_key) AS nulos_cliente_key
FROM ${fact_sales}
