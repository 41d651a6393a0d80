SELECT lines.region AS line_region, members.region AS customer_region, members.tipo_cliente,
       count(*) AS line_count,
       count(DISTINCT customer_id) AS customers,
       CAST(round(sum(valor_bruto), 2) AS DOUBLE) AS amount
FROM ${enriched_lines} AS lines
JOIN ${dim_customer} AS members USING (customer_id)
GROUP BY ALL
