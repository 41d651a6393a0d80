SELECT lines.country,
       count(*) AS line_count,
       count(DISTINCT nullif(customer_id, 0)) AS customers,
       CAST(round(sum(valor_bruto), 2) AS DOUBLE) AS amount,
       listed.region AS suggested_region
FROM ${enriched_lines} AS lines
LEFT JOIN ${country_regions} AS listed
       ON upper(listed.country) = upper(trim(regexp_replace(lines.country, '[\s\v]+', ' ', 'g'), ' '))
WHERE lines.region = 'Otra Región'
GROUP BY ALL
