WITH sales AS (
    SELECT line_pos, invoice_no, stock_code, precio_unitario
    FROM ${enriched_lines}
    WHERE indicador_cancelacion = 0 AND stock_code IS NOT NULL AND precio_unitario > 0
), medians AS (
    SELECT stock_code, list_sort(list(precio_unitario))[(count(*) + 1) // 2] AS median_price
    FROM sales
    GROUP BY stock_code
)
SELECT sales.*, median_price, CAST(precio_unitario AS DOUBLE) / CAST(median_price AS DOUBLE) AS price_ratio
FROM sales
JOIN medians USING (stock_code)
WHERE precio_unitario > 5 * median_price OR 5 * precio_unitario < median_price
