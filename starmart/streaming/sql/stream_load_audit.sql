WITH arrivals AS (SELECT feed_pos, batch_no, count(*) AS copies FROM invoice_feed GROUP BY ALL)
SELECT batch_no,
       CAST(sum(copies) AS BIGINT) AS rows_received,
       CAST(sum(copies - 1) AS BIGINT) AS retries,
       count(*) - count(invoice_date) AS rows_dropped,
       count(invoice_date) AS rows_staged,
       count(*) FILTER (indicador_cancelacion = 1) AS cancelled_lines,
       count(*) FILTER (received_at > invoice_date + INTERVAL 24 HOUR) AS late_lines,
       min(invoice_date) AS first_invoice_date,
       max(invoice_date) AS last_invoice_date
FROM arrivals
LEFT JOIN ${stream_feed_dedup} USING (feed_pos, batch_no)
GROUP BY batch_no
