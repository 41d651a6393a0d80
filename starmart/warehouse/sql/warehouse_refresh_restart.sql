WITH phases AS (
    SELECT unnest(['before', 'stopped']) AS phase, * FROM ${table_counts}
    UNION ALL
    SELECT 'resumed', * FROM (WITH invoice_lines AS ${upserted_lines} SELECT * FROM ${table_counts})
)
SELECT *, nullif(total, 0) AS max_key FROM phases
