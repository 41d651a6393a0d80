WITH days AS (
    SELECT customer_id, fecha, country, region
    FROM ${enriched_lines}
    WHERE customer_id <> 0 AND country IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, fecha ORDER BY invoice_date DESC, line_pos DESC) = 1
), moves AS (
    SELECT * FROM days QUALIFY country IS DISTINCT FROM lag(country) OVER (PARTITION BY customer_id ORDER BY fecha)
)
SELECT customer_id, CAST(row_number() OVER by_day AS INTEGER) AS version_no, country, region,
       fecha AS valid_from, lead(fecha) OVER by_day AS valid_to, lead(fecha) OVER by_day IS NULL AS is_current
FROM moves
WINDOW by_day AS (PARTITION BY customer_id ORDER BY fecha)
