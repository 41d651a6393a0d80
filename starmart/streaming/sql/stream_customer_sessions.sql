WITH lines AS (
    SELECT *, invoice_date > lag(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date)
                             + INTERVAL 30 MINUTE AS follows_pause
    FROM ${enriched_lines}
    WHERE customer_id <> 0
), numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY customer_id ORDER BY invoice_date) AS session_no
    FROM lines
)
SELECT customer_id, min(invoice_date) AS first_time, max(invoice_date) AS last_time,
       count(*) AS line_count,
       count(DISTINCT invoice_no) AS invoices,
       CAST(round(sum(valor_bruto), 2) AS DOUBLE) AS amount
FROM numbered
GROUP BY customer_id, session_no
