SELECT franja_horaria, count(*) AS transacciones, CAST(round(sum(valor_bruto), 2) AS DOUBLE) AS valor_total
FROM ${star_rows}
GROUP BY ALL
ORDER BY transacciones DESC, franja_horaria
