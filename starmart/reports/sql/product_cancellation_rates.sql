SELECT stock_code,
       CAST(coalesce(sum(cantidad) FILTER (indicador_cancelacion = 0 AND cantidad > 0), 0) AS DOUBLE) AS units_sold,
       CAST(coalesce(sum(abs(cantidad)) FILTER (indicador_cancelacion = 1), 0) AS DOUBLE) AS units_cancelled,
       count(*) FILTER (indicador_cancelacion = 1) AS cancelled_lines,
       CAST(round(coalesce(sum(valor_bruto) FILTER (indicador_cancelacion = 1), 0), 2) AS DOUBLE) AS cancelled_amount,
       units_cancelled / nullif(units_sold, 0) AS cancellation_rate
FROM ${enriched_lines}
WHERE stock_code IS NOT NULL
GROUP BY stock_code
