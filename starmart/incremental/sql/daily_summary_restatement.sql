WITH earlier AS ${daily_summary},
later AS (WITH invoice_lines AS ${upserted_lines} SELECT * FROM ${daily_summary})
SELECT fecha, region,
       CASE WHEN earlier.line_count IS NULL THEN 'added' WHEN later.line_count IS NULL THEN 'removed'
            ELSE 'restated' END AS change_kind,
       coalesce(earlier.line_count, 0) AS lines_before,
       coalesce(later.line_count, 0) AS lines_after,
       coalesce(earlier.amount, 0) AS amount_before,
       coalesce(later.amount, 0) AS amount_after
FROM earlier
FULL JOIN later USING (fecha, region)
WHERE lines_before <> lines_after OR amount_before <> amount_after
