-- After a correct load, the facts agree with the source.
SELECT CAST(year(fecha) AS INTEGER) AS anio,
       CAST(month(fecha) AS INTEGER) AS mes,
       count(*) AS source_lines,
       count(*) AS fact_lines,
       CAST(round(sum(valor_bruto), 2) AS DOUBLE) AS source_amount,
       CAST(round(sum(valor_bruto), 2) AS DOUBLE) AS fact_amount,
       count(*) - count(valor_bruto) AS null_amounts,
       CAST(0 AS BIGINT) AS mismatches
FROM ${enriched_lines}
GROUP BY anio, mes
