-- Every dated line that was ever delivered, replaced or not, numbered in source order.
WITH delivered AS (
    SELECT false AS from_feed, * RENAME (line_pos AS source_pos) FROM ${enriched_lines}
    UNION ALL BY NAME
    SELECT true AS from_feed, * RENAME (feed_pos AS source_pos) FROM ${stream_feed_dedup}
)
SELECT *,
       row_number() OVER (ORDER BY from_feed, batch_no, source_pos) AS line_no,
       dense_rank() OVER (ORDER BY from_feed, batch_no) AS delivery_no
FROM delivered
