WITH months AS (
    SELECT stock_code, CAST(date_trunc('month', fecha) AS DATE) AS month_start,
           sum(valor_bruto) AS total, CAST(sum(cantidad) AS DOUBLE) AS units
    FROM ${enriched_lines}
    WHERE indicador_cancelacion = 0 AND cantidad > 0 AND stock_code IS NOT NULL AND precio_unitario IS NOT NULL
    GROUP BY ALL
), pairs AS (
    SELECT month_start, earlier.total AS was, months.total AS became,
           CAST(CAST(earlier.total AS DOUBLE) * (months.units - earlier.units) / earlier.units AS DECIMAL(30, 7))
               AS volume
    FROM months
    FULL JOIN (SELECT * REPLACE (CAST(month_start + INTERVAL 1 MONTH AS DATE) AS month_start) FROM months) AS earlier
        USING (stock_code, month_start)
)
SELECT month_start,
       CAST(round(coalesce(sum(was), 0), 2) AS DOUBLE) AS prior_amount,
       CAST(round(coalesce(sum(volume), 0), 2) AS DOUBLE) AS volume_effect,
       CAST(round(coalesce(sum(became - was - volume), 0), 2) AS DOUBLE) AS price_effect,
       CAST(round(coalesce(sum(became) FILTER (was IS NULL), 0), 2) AS DOUBLE) AS added_products,
       CAST(round(coalesce(sum(-was) FILTER (became IS NULL), 0), 2) AS DOUBLE) AS dropped_products,
       CAST(round(coalesce(sum(became), 0), 2) AS DOUBLE) AS amount
FROM pairs
WHERE month_start <= (SELECT max(month_start) FROM months)
GROUP BY month_start
