SELECT stock_code, descripcion, count(*) AS veces_vendido, CAST(round(sum(valor_bruto), 2) AS DOUBLE) AS ingresos_brutos
FROM ${star_rows}
WHERE indicador_cancelacion = 0 AND stock_code IS NOT NULL
GROUP BY ALL
ORDER BY ingresos_brutos DESC NULLS LAST, stock_code
LIMIT 10
