WITH states AS (
    SELECT customer_id, changed_at, account_type, is_live, coalesce(region, 'Otra Región') AS region
    FROM ${account_changes}
    LEFT JOIN ${country_regions} USING (country)
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY record_id DESC) = 1
)
SELECT CAST(year(fecha) AS INTEGER) AS anio,
       is_live IS TRUE AS in_crm,
       CASE WHEN is_live THEN states.region ELSE lines.region END AS region,
       CASE WHEN is_live THEN account_type END AS account_type,
       count(*) AS line_count,
       CAST(round(sum(valor_bruto), 2) AS DOUBLE) AS amount
FROM ${enriched_lines} AS lines
ASOF LEFT JOIN states ON lines.customer_id = states.customer_id AND lines.invoice_date >= states.changed_at
GROUP BY ALL
