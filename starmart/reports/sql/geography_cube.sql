SELECT ['country', 'region', 'all'][grouping(region) + grouping(country) + 1] AS geo_level,
       region, country, tipo_cliente, anio,
       count(*) AS line_count,
       count(DISTINCT customer_id) AS customers,
       CAST(round(sum(valor_bruto), 2) AS DOUBLE) AS amount
FROM ${star_rows}
GROUP BY ROLLUP (region, country), CUBE (tipo_cliente, anio)
HAVING count(*) > 0
