WITH unlisted AS (
    SELECT stock_code, descripcion,
           list_distinct(regexp_extract_all(upper(nullif(descripcion, 'SIN DESCRIPCIÓN')), '[^\s\v]+')) AS words
    FROM ${dim_product}
    ANTI JOIN product_catalog ON stock_code = stockcode
), entries AS (
    SELECT stockcode,
           list_distinct(regexp_extract_all(upper(nullif(description, 'SIN DESCRIPCIÓN')), '[^\s\v]+')) AS words
    FROM product_catalog
), scored AS (
    SELECT stock_code, stockcode, count(*) / (sold.size + listed.size - count(*)) AS similarity
    FROM (SELECT stock_code, len(words) AS size, unnest(words) AS word FROM unlisted) AS sold
    JOIN (SELECT stockcode, len(words) AS size, unnest(words) AS word FROM entries) AS listed USING (word)
    GROUP BY stock_code, stockcode, sold.size, listed.size
    HAVING similarity >= 0.75
)
SELECT stock_code, descripcion, stockcode AS catalog_code, similarity
FROM unlisted
LEFT JOIN scored USING (stock_code)
QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY similarity DESC, stockcode) = 1
