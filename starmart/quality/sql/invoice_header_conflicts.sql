SELECT invoice_no,
       count(*) AS line_count,
       count(DISTINCT invoice_date) AS time_count,
       count(DISTINCT customer_id) AS customer_count,
       count(DISTINCT [country]) AS country_count,
       min(invoice_date) AS first_time,
       max(invoice_date) AS last_time
FROM ${enriched_lines}
GROUP BY invoice_no
HAVING time_count > 1 OR customer_count > 1 OR country_count > 1
