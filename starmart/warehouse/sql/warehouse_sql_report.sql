SELECT anio, trimestre, region, franja_horaria,
       count(*) AS line_count,
       count(DISTINCT invoice_no) AS invoices,
       count(DISTINCT stock_code) AS products,
       CAST(round(sum(valor_bruto), 2) AS DOUBLE) AS amount
FROM ${star_rows}
WHERE indicador_cancelacion = 0 AND stock_code IS NOT NULL
GROUP BY ALL
