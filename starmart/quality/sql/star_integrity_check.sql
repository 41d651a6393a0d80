WITH used AS (WITH invoice_lines AS ${upserted_lines} SELECT * FROM ${fact_members}),
members AS (
    SELECT DISTINCT 'new' AS dims, foreign_key, surrogate_key, natural_key FROM used
    UNION ALL
    SELECT DISTINCT 'old', foreign_key, surrogate_key, natural_key FROM ${fact_members}
), checks AS (
    SELECT dims, unnest(['fecha_key', 'hora_key', 'producto_key', 'cliente_key']) AS foreign_key
    FROM (VALUES ('new'), ('old')) AS sets(dims)
)
SELECT dims, foreign_key,
       count(used.tabla) FILTER (used.surrogate_key IS NULL) AS null_keys,
       count(used.surrogate_key) FILTER (members.surrogate_key IS NULL) AS orphan_keys,
       count(*) FILTER (members.natural_key <> used.natural_key) AS wrong_members,
       count(*) FILTER (members.natural_key = used.natural_key) AS right_members
FROM checks
LEFT JOIN used USING (foreign_key)
LEFT JOIN members USING (dims, foreign_key, surrogate_key)
GROUP BY dims, foreign_key
