SELECT (SELECT count(*) FROM invoice_lines) AS rows_read, count(*) AS fact_rows,
       CAST(round(coalesce(sum(valor_bruto), 0), 2) AS DOUBLE) AS amount
FROM ${enriched_lines}
