SELECT row_number() OVER (ORDER BY customer_id) AS cliente_key,
       customer_id,
       tipo_cliente,
       arg_max_null(country, line_pos) AS country,
       arg_max(region, line_pos) AS region
FROM ${enriched_lines}
GROUP BY customer_id, tipo_cliente
