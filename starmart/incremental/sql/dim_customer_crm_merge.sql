WITH accounts AS (
    SELECT * FROM ${account_changes}
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, record_id DESC) = 1 AND is_live
), members AS (
    SELECT row_number() OVER (ORDER BY buyers.cliente_key NULLS LAST, customer_id) AS cliente_key,
           customer_id, coalesce(accounts.country, buyers.country) AS country, account_type, is_live IS TRUE AS in_crm
    FROM ${dim_customer} AS buyers
    FULL JOIN accounts USING (customer_id)
)
SELECT cliente_key, customer_id,
       CASE WHEN customer_id = 0 THEN 'Desconocido' ELSE 'Registrado' END AS tipo_cliente,
       country, coalesce(region, 'Otra Región') AS region, account_type, in_crm
FROM members
LEFT JOIN ${country_regions} USING (country)
