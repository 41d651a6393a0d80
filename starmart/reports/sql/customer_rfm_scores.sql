WITH buyers AS (
    SELECT customer_id,
           CAST(max(max(fecha)) OVER () - max(fecha) AS INTEGER) AS recency_days,
           count(DISTINCT invoice_no) AS frequency,
           CAST(round(coalesce(sum(valor_bruto), 0), 2) AS DOUBLE) AS monetary
    FROM ${enriched_lines}
    WHERE indicador_cancelacion = 0 AND customer_id <> 0
    GROUP BY customer_id
)
SELECT *,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS r_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS INTEGER) AS f_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS INTEGER) AS m_score
FROM buyers
