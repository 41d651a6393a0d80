WITH filled AS (
    SELECT * REPLACE (coalesce(TRY_CAST(customer_id AS BIGINT), 0) AS customer_id) FROM ${staged_lines}
)
SELECT filled.*,
       CAST(invoice_date AS DATE) AS fecha,
       CAST(hour(invoice_date) AS INTEGER) AS hora,
       CAST(minute(invoice_date) AS INTEGER) AS minuto,
       CAST(starts_with(invoice_no, 'C') AS INTEGER) AS indicador_cancelacion,
       CAST(CAST(cantidad AS DECIMAL(20, 3)) * precio_unitario AS DECIMAL(27, 7)) AS valor_bruto,
       CASE WHEN customer_id = 0 THEN 'Desconocido' ELSE 'Registrado' END AS tipo_cliente,
       coalesce(regions.region, 'Otra Región') AS region
FROM filled
LEFT JOIN ${country_regions} AS regions USING (country)
