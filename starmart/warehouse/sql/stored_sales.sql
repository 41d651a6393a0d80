SELECT venta_key, invoice_no, fecha_key, hora_key, producto_key, cliente_key,
       cantidad, precio_unitario, valor_bruto, indicador_cancelacion,
       fecha, hora, minuto, franja_horaria, stock_code, descripcion, customer_id, tipo_cliente, country, region
FROM ${star_rows}
