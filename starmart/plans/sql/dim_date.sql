SELECT row_number() OVER (ORDER BY fecha) AS fecha_key,
       fecha,
       CAST(year(fecha) AS INTEGER) AS anio,
       CAST(quarter(fecha) AS INTEGER) AS trimestre,
       CAST(month(fecha) AS INTEGER) AS mes,
       monthname(fecha) AS nombre_mes,
       CAST(weekofyear(fecha) AS INTEGER) AS semana,
       CAST(day(fecha) AS INTEGER) AS dia,
       dayname(fecha) AS nombre_dia
FROM (SELECT DISTINCT fecha FROM ${enriched_lines})
