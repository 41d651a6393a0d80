-- Four rows per fact: each foreign key with the natural key that it stands for.
SELECT unnest(['DIM_FECHA', 'DIM_HORA', 'DIM_PRODUCTO', 'DIM_CLIENTE']) AS tabla,
       unnest(['fecha_key', 'hora_key', 'producto_key', 'cliente_key']) AS foreign_key,
       unnest([fecha_key, hora_key, producto_key, cliente_key]) AS surrogate_key,
       unnest([CAST(fecha AS VARCHAR), printf('%02d:%02d', hora, minuto), stock_code, CAST(customer_id AS VARCHAR)])
           AS natural_key
FROM ${star_rows}
