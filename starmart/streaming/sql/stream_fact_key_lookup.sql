SELECT feed_pos, invoice_no, stock_code, customer_id, valor_bruto, producto_key, cliente_key,
       cliente_key IS NULL OR (stock_code IS NOT NULL AND producto_key IS NULL) AS parked
FROM ${stream_feed_dedup}
LEFT JOIN ${dim_product} USING (stock_code)
LEFT JOIN ${dim_customer} USING (customer_id)
