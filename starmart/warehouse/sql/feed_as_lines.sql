-- The feed without its retries, in the shape of the landing table.
SELECT DISTINCT feed_pos AS line_pos, * EXCLUDE (feed_pos, batch_no, received_at) FROM invoice_feed
