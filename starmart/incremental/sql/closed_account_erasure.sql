WITH closed AS (
    SELECT customer_id, true AS is_closed FROM ${account_changes}
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, record_id DESC) = 1 AND NOT is_live
), sales AS (
    SELECT IF(is_closed, 0, customer_id) AS customer_id, count(*) AS line_count,
           CAST(round(sum(valor_bruto), 2) AS DOUBLE) AS amount, count(is_closed) AS moved_lines
    FROM ${enriched_lines}
    LEFT JOIN closed USING (customer_id)
    GROUP BY 1
), members AS ${dim_customer}
SELECT coalesce(cliente_key, (SELECT count(*) + 1 FROM members)) AS cliente_key, customer_id,
       coalesce(tipo_cliente, 'Desconocido') AS tipo_cliente, country, coalesce(region, 'Otra Región') AS region,
       line_count, amount, moved_lines
FROM sales
LEFT JOIN members USING (customer_id)
