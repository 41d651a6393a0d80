WITH sales AS (
    SELECT *, CAST(date_trunc('month', min(fecha) OVER (PARTITION BY customer_id)) AS DATE) AS cohort_month
    FROM ${enriched_lines}
    WHERE indicador_cancelacion = 0 AND customer_id <> 0
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM sales GROUP BY ALL
)
SELECT cohort_month,
       CAST(date_diff('month', cohort_month, fecha) AS INTEGER) AS months_since,
       cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / cohort_size AS retention,
       CAST(round(sum(valor_bruto), 2) AS DOUBLE) AS amount
FROM sales
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
