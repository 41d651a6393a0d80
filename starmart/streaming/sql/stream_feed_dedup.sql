WITH delivered AS (SELECT DISTINCT * FROM invoice_feed),
lines AS (
    WITH invoice_lines AS (SELECT feed_pos AS line_pos, * EXCLUDE (feed_pos, batch_no, received_at) FROM delivered)
    SELECT * FROM ${enriched_lines}
)
SELECT feed_pos, batch_no, received_at, lines.* EXCLUDE (line_pos)
FROM delivered
JOIN lines ON line_pos = feed_pos
