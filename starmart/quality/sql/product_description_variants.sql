WITH spellings AS (
    SELECT stock_code, descripcion, count(*) AS lines
    FROM ${staged_lines}
    WHERE descripcion IS NOT NULL
    GROUP BY ALL
), variants AS (
    SELECT stock_code,
           count(*) AS variants,
           count(DISTINCT upper(trim(regexp_replace(descripcion, '[\s\v]+', ' ', 'g'), ' '))) AS normalised_variants,
           first(descripcion ORDER BY lines DESC, descripcion) AS usual_description,
           max(lines) AS usual_lines
    FROM spellings
    GROUP BY stock_code
    HAVING count(*) > 1
)
SELECT variants.*, descripcion AS dimension_description, descripcion = usual_description AS agrees
FROM variants
JOIN ${dim_product} USING (stock_code)
