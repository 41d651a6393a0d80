WITH earlier AS (SELECT DISTINCT tabla, natural_key, surrogate_key AS old_key FROM ${fact_members}),
later AS (
    WITH invoice_lines AS ${upserted_lines}
    SELECT DISTINCT tabla, natural_key, surrogate_key AS new_key FROM ${fact_members}
)
SELECT tabla, natural_key, old_key, new_key,
       CASE WHEN old_key IS NULL THEN 'added' WHEN new_key IS NULL THEN 'removed'
            WHEN old_key = new_key THEN 'same' ELSE 'moved' END AS change_kind
FROM earlier
FULL JOIN later USING (tabla, natural_key)
WHERE natural_key IS NOT NULL
