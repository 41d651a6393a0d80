WITH delivered AS (
    SELECT false AS from_feed, line_pos AS source_pos, CAST(NULL AS INTEGER) AS batch_no, * EXCLUDE (line_pos)
    FROM invoice_lines
    UNION ALL
    SELECT DISTINCT true, * EXCLUDE (received_at) FROM invoice_feed
)
SELECT * FROM delivered
QUALIFY rank() OVER (PARTITION BY invoiceno ORDER BY batch_no DESC NULLS LAST) = 1
