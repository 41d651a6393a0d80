SELECT fecha, region, count(*) AS line_count, CAST(round(coalesce(sum(valor_bruto), 0), 2) AS DOUBLE) AS amount
FROM ${enriched_lines}
GROUP BY ALL
