WITH customers AS (
    SELECT customer_id, row_number() OVER (ORDER BY min(delivery_no), customer_id) AS cliente_key,
           arg_max_null(country, line_no) AS country, arg_min_null(batch_no, delivery_no) AS inserted_batch
    FROM ${all_dated_lines}
    GROUP BY customer_id
)
SELECT feed_pos, invoice_no, valor_bruto, greatest(products.inserted_batch, customers.inserted_batch) AS released_batch,
       products.producto_key, customers.cliente_key, stock_code, descripcion, customer_id, country
FROM ${stream_fact_key_lookup}
LEFT JOIN ${dim_product_upsert} AS products USING (stock_code)
JOIN customers USING (customer_id)
WHERE parked
