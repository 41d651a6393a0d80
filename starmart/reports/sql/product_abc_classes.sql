WITH products AS (
    SELECT stock_code, round(sum(valor_bruto), 2) AS earned
    FROM ${enriched_lines}
    WHERE indicador_cancelacion = 0 AND stock_code IS NOT NULL
    GROUP BY stock_code
    HAVING earned > 0
), ranked AS (
    SELECT *, row_number() OVER best_first AS rank_no, sum(earned) OVER best_first AS so_far,
           sum(earned) OVER () AS total
    FROM products
    WINDOW best_first AS (ORDER BY earned DESC, stock_code)
)
SELECT stock_code, CAST(earned AS DOUBLE) AS revenue, rank_no,
       CAST(so_far AS DOUBLE) / CAST(total AS DOUBLE) AS cumulative_share,
       CASE WHEN so_far - earned < 0.80 * total THEN 'A'
            WHEN so_far - earned < 0.95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
