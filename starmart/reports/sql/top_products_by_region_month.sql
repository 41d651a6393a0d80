WITH totals AS (
    SELECT region, anio, mes, stock_code, descripcion, count(*) AS lines, round(sum(valor_bruto), 2) AS amount
    FROM ${star_rows}
    WHERE indicador_cancelacion = 0 AND stock_code IS NOT NULL
    GROUP BY ALL
)
SELECT region, anio, mes,
       CAST(row_number() OVER best_first AS INTEGER) AS rank_no,
       stock_code, descripcion, lines AS veces_vendido, CAST(amount AS DOUBLE) AS ingresos_brutos
FROM totals
WINDOW best_first AS (PARTITION BY region, anio, mes ORDER BY amount DESC NULLS LAST, stock_code)
QUALIFY rank_no <= 10
