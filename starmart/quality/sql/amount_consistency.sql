WITH first_lines AS (
    SELECT *, CAST(cantidad AS DECIMAL(20, 3)) * precio_unitario AS recomputed
    FROM ${enriched_lines}
    QUALIFY row_number() OVER (ORDER BY line_pos) <= 10
)
SELECT invoice_no,
       CAST(cantidad AS DOUBLE) AS cantidad,
       CAST(precio_unitario AS DOUBLE) AS precio_unitario,
       CAST(valor_bruto AS DOUBLE) AS valor_bruto,
       CAST(round(recomputed, 2) AS DOUBLE) AS valor_calculado,
       CAST(round(first_lines.valor_bruto - recomputed, 4) AS DOUBLE) AS diferencia
FROM first_lines
ORDER BY line_pos
