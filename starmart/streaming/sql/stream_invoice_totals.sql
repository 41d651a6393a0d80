WITH delivered AS (SELECT DISTINCT feed_pos, batch_no, invoiceno FROM invoice_feed)
SELECT invoiceno AS invoice_no,
       count(*) OVER (PARTITION BY invoiceno) AS deliveries,
       batch_no,
       count(invoice_date) AS line_count,
       count(*) - count(invoice_date) AS dropped_lines,
       CAST(round(sum(valor_bruto), 2) AS DOUBLE) AS amount
FROM delivered
LEFT JOIN ${stream_feed_dedup} USING (feed_pos, batch_no)
GROUP BY invoiceno, batch_no
QUALIFY batch_no = max(batch_no) OVER (PARTITION BY invoiceno)
