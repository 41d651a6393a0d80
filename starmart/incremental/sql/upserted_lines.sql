-- The lines that stand after the feed, in the shape of the landing table.
SELECT row_number() OVER (ORDER BY from_feed, batch_no, source_pos) AS line_pos,
       * EXCLUDE (from_feed, source_pos, batch_no)
FROM ${invoice_upsert}
