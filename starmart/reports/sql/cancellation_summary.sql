-- The mean is rounded in whole ten-millionths, because DuckDB divides decimals as doubles.
WITH flags AS (
    SELECT indicador_cancelacion, count(*) AS lines, nullif(count(valor_bruto), 0) AS amounts,
           sum(valor_bruto) AS total,
           sum(CAST(abs(valor_bruto) * 10000000 AS HUGEINT)) AS magnitude
    FROM ${enriched_lines}
    GROUP BY ALL
)
SELECT indicador_cancelacion,
       lines AS transacciones,
       CAST(round(total, 2) AS DOUBLE) AS valor_total,
       (magnitude + 50000 * amounts) // (100000 * amounts) / 100 AS ticket_promedio
FROM flags
ORDER BY 1
