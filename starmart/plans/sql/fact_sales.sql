SELECT venta_key, invoice_no, fecha_key, hora_key, producto_key, cliente_key,
       cantidad, precio_unitario, valor_bruto, indicador_cancelacion
FROM ${star_rows}
