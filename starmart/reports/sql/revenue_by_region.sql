SELECT region, count(*) AS transacciones, CAST(round(sum(valor_bruto), 2) AS DOUBLE) AS ingresos_brutos
FROM ${star_rows}
GROUP BY ALL
ORDER BY ingresos_brutos DESC NULLS LAST, region
LIMIT 10
