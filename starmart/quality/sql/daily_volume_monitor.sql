WITH totals AS (SELECT fecha, count(*) AS lines FROM ${enriched_lines} GROUP BY fecha),
days AS (
    SELECT fecha, coalesce(lines, 0) AS line_count
    FROM (SELECT CAST(unnest(generate_series(min(fecha), max(fecha), INTERVAL 1 DAY)) AS DATE) AS fecha FROM totals)
    LEFT JOIN totals USING (fecha)
), compared AS (
    SELECT days.*, CASE WHEN count(*) = 8 THEN list_sort(list(earlier.line_count))[4] END AS usual_lines
    FROM days
    LEFT JOIN days AS earlier ON days.fecha - earlier.fecha IN (7, 14, 21, 28, 35, 42, 49, 56)
    GROUP BY days.fecha, days.line_count
)
SELECT *,
       CASE WHEN usual_lines IS NULL THEN 'unknown'
            WHEN line_count = 0 AND usual_lines > 0 THEN 'missing'
            WHEN line_count * 3 < usual_lines THEN 'low'
            WHEN line_count > usual_lines * 3 THEN 'high'
            ELSE 'ok' END AS status
FROM compared
