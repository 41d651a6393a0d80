SELECT row_number() OVER (ORDER BY coalesce(sold.stock_code, stockcode)) AS producto_key,
       coalesce(sold.stock_code, stockcode) AS stock_code,
       coalesce(description, sold.descripcion, 'SIN DESCRIPCIÓN') AS descripcion,
       category,
       CASE WHEN stockcode IS NULL THEN 'lines_only'
            WHEN sold.stock_code IS NULL THEN 'catalog_only' ELSE 'both' END AS origin
FROM ${dim_product} AS sold
FULL JOIN product_catalog ON sold.stock_code = stockcode
