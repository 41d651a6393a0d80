WITH loads AS (
    SELECT 1 AS load_no, * FROM (WITH invoice_lines AS ${feed_as_lines} SELECT * FROM ${table_counts})
    UNION ALL
    SELECT 2, * FROM ${table_counts}
    UNION ALL
    SELECT 3, * FROM (WITH invoice_lines AS ${upserted_lines} SELECT * FROM ${table_counts})
)
SELECT load_no, tabla, ['freed', 'kept', 'current'][load_no] AS status,
       total AS rows_before, CASE WHEN load_no > 1 THEN total END AS rows_after
FROM loads
