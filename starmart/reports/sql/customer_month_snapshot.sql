WITH activity AS (
    SELECT customer_id, CAST(date_trunc('month', fecha) AS DATE) AS month_start,
           count(DISTINCT invoice_no) FILTER (indicador_cancelacion = 0) AS orders,
           sum(valor_bruto) AS total
    FROM ${enriched_lines}
    GROUP BY ALL
), months AS (
    SELECT customer_id,
           CAST(unnest(generate_series(min(month_start), (SELECT max(month_start) FROM activity), INTERVAL 1 MONTH))
                AS DATE) AS month_start
    FROM activity
    WHERE customer_id <> 0
    GROUP BY customer_id
)
SELECT customer_id, month_start,
       coalesce(orders, 0) AS invoices,
       CAST(round(coalesce(total, 0), 2) AS DOUBLE) AS amount,
       CAST(round(coalesce(sum(total) OVER so_far, 0), 2) AS DOUBLE) AS lifetime_amount,
       CAST(date_diff('month', max(month_start) FILTER (orders > 0) OVER so_far, month_start) AS INTEGER) AS idle_months
FROM months
LEFT JOIN activity USING (customer_id, month_start)
WINDOW so_far AS (PARTITION BY customer_id ORDER BY month_start)
