WITH deliveries AS (
    SELECT stock_code, delivery_no, batch_no, coalesce(arg_max_null(descripcion, line_no), 'SIN DESCRIPCIÓN') AS name
    FROM ${all_dated_lines}
    WHERE stock_code IS NOT NULL
    GROUP BY ALL
), changes AS (
    SELECT *, name <> lag(name) OVER (PARTITION BY stock_code ORDER BY delivery_no) AS is_update FROM deliveries
)
SELECT row_number() OVER (ORDER BY min(delivery_no), stock_code) AS producto_key,
       stock_code,
       arg_max(name, delivery_no) AS descripcion,
       arg_min_null(batch_no, delivery_no) AS inserted_batch,
       count(*) FILTER (is_update) AS updates,
       max(batch_no) FILTER (is_update) AS updated_batch
FROM changes
GROUP BY stock_code
