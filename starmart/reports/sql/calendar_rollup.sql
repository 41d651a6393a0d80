SELECT CAST(5 - bit_count(grouping(anio, trimestre, mes, semana, dia)) AS INTEGER) AS depth,
       anio, trimestre, mes, semana, dia,
       count(*) AS line_count,
       count(DISTINCT invoice_no) AS invoices,
       CAST(round(coalesce(sum(valor_bruto) FILTER (indicador_cancelacion = 0), 0), 2) AS DOUBLE) AS gross_amount,
       CAST(round(coalesce(sum(valor_bruto) FILTER (indicador_cancelacion = 1), 0), 2) AS DOUBLE) AS cancelled_amount,
       CAST(round(coalesce(sum(valor_bruto), 0), 2) AS DOUBLE) AS net_amount
FROM ${star_rows}
GROUP BY ROLLUP (anio, trimestre, mes, semana, dia)
HAVING count(*) > 0
