WITH days AS (
    SELECT stock_code, fecha, precio_unitario AS price
    FROM ${enriched_lines}
    WHERE indicador_cancelacion = 0 AND stock_code IS NOT NULL AND precio_unitario > 0
    GROUP BY stock_code, fecha, precio_unitario
    QUALIFY row_number() OVER (PARTITION BY stock_code, fecha ORDER BY count(*) DESC, precio_unitario DESC) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY fecha)
              - row_number() OVER (PARTITION BY stock_code, price ORDER BY fecha) AS run
    FROM days
)
SELECT stock_code, min(fecha) AS first_day, max(fecha) AS last_day, count(*) AS selling_days, price,
       lag(price) OVER (PARTITION BY stock_code ORDER BY min(fecha)) AS previous_price
FROM runs
GROUP BY stock_code, price, run
