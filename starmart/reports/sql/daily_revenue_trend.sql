WITH totals AS (
    SELECT region, fecha AS traded, count(*) AS lines, sum(valor_bruto) AS total FROM ${star_rows} GROUP BY ALL
), calendar AS (
    SELECT CAST(unnest(generate_series(min(traded), max(traded), INTERVAL 1 DAY)) AS DATE) AS fecha FROM totals
), series AS (
    SELECT region, unnest((SELECT list(fecha) FROM calendar)) AS fecha FROM (SELECT DISTINCT region FROM totals)
)
SELECT series.region, fecha,
       coalesce(max(lines) FILTER (traded = fecha), 0) AS line_count,
       CAST(round(coalesce(sum(total) FILTER (traded = fecha), 0), 2) AS DOUBLE) AS amount,
       CAST(round(coalesce(sum(total) FILTER (traded >= fecha - 6), 0), 2) AS DOUBLE) AS amount_7d,
       CAST(round(coalesce(sum(total) FILTER (year(traded) = year(fecha)), 0), 2) AS DOUBLE) AS amount_ytd
FROM series
LEFT JOIN totals ON series.region = totals.region AND traded BETWEEN fecha - 366 AND fecha
GROUP BY ALL
