SELECT region, nombre_dia,
       CAST(round(coalesce(sum(valor_bruto) FILTER (hora BETWEEN 0 AND 5), 0), 2) AS DOUBLE) AS madrugada,
       CAST(round(coalesce(sum(valor_bruto) FILTER (hora BETWEEN 6 AND 11), 0), 2) AS DOUBLE) AS manana,
       CAST(round(coalesce(sum(valor_bruto) FILTER (hora BETWEEN 12 AND 17), 0), 2) AS DOUBLE) AS tarde,
       CAST(round(coalesce(sum(valor_bruto) FILTER (hora BETWEEN 18 AND 23), 0), 2) AS DOUBLE) AS noche,
       count(*) AS line_count
FROM ${star_rows}
GROUP BY ALL
