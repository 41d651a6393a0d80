SELECT row_number() OVER (ORDER BY stock_code) AS producto_key,
       stock_code,
       coalesce(arg_max_null(descripcion, line_pos), 'SIN DESCRIPCIÓN') AS descripcion
FROM ${staged_lines}
WHERE stock_code IS NOT NULL
GROUP BY stock_code
