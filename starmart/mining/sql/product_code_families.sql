WITH RECURSIVE lines AS (SELECT * FROM ${staged_lines} WHERE stock_code IS NOT NULL),
traits AS (
    SELECT stock_code, 'code' AS kind, upper(trim(regexp_replace(stock_code, '[\s\v]+', ' ', 'g'), ' ')) AS spelling
    FROM lines
    UNION
    SELECT stock_code, 'name', nullif(upper(trim(regexp_replace(descripcion, '[\s\v]+', ' ', 'g'), ' ')), '')
    FROM lines
    WHERE precio_unitario > 0
), links AS MATERIALIZED (
    SELECT DISTINCT a.stock_code AS origin, b.stock_code AS target
    FROM traits AS a JOIN traits AS b USING (kind, spelling)
), reached(stock_code, kin) AS (
    SELECT origin, target FROM links
    UNION
    SELECT stock_code, target FROM reached JOIN links ON origin = kin
)
SELECT stock_code, min(kin) AS family_code, count(*) AS family_size FROM reached GROUP BY stock_code
