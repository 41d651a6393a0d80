SELECT date_trunc('hour', invoice_date) AS hour_start, region,
       count(*) AS line_count,
       count(*) FILTER (indicador_cancelacion = 1) AS cancelled_lines,
       CAST(round(sum(valor_bruto), 2) AS DOUBLE) AS amount
FROM ${enriched_lines}
GROUP BY ALL
