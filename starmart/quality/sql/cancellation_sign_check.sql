SELECT indicador_cancelacion,
       coalesce(['negative', 'zero', 'positive'][sign(cantidad) + 2], 'missing') AS quantity_sign,
       coalesce(['negative', 'zero', 'positive'][sign(precio_unitario) + 2], 'missing') AS price_sign,
       count(*) AS line_count,
       count(DISTINCT invoice_no) AS invoices,
       CAST(round(sum(valor_bruto), 2) AS DOUBLE) AS amount
FROM ${enriched_lines}
GROUP BY ALL
