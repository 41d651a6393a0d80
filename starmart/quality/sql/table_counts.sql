SELECT * FROM (
UNPIVOT (
    SELECT count(DISTINCT fecha) AS DIM_FECHA,
           count(DISTINCT hora * 60 + minuto) AS DIM_HORA,
           count(DISTINCT stock_code) AS DIM_PRODUCTO,
           count(DISTINCT customer_id) AS DIM_CLIENTE,
           count(*) AS FACT_VENTAS
    FROM ${enriched_lines}
) ON COLUMNS(*) INTO NAME tabla VALUE total
)
