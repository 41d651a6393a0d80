WITH months AS (
    SELECT customer_id, CAST(date_trunc('month', fecha) AS DATE) AS month_start, coalesce(sum(valor_bruto), 0) AS total
    FROM ${enriched_lines}
    WHERE indicador_cancelacion = 0 AND customer_id <> 0
    GROUP BY ALL
), pairs AS (
    SELECT month_start, earlier.total AS was, months.total AS became,
           month_start = min(month_start) OVER (PARTITION BY customer_id) AS is_first
    FROM months
    FULL JOIN (SELECT * REPLACE (CAST(month_start + INTERVAL 1 MONTH AS DATE) AS month_start) FROM months) AS earlier
        USING (customer_id, month_start)
)
SELECT month_start,
       CAST(round(coalesce(sum(was), 0), 2) AS DOUBLE) AS prior_amount,
       CAST(round(coalesce(sum(became) FILTER (is_first), 0), 2) AS DOUBLE) AS new_customers,
       CAST(round(coalesce(sum(became) FILTER (was IS NULL AND NOT is_first), 0), 2) AS DOUBLE) AS returning_customers,
       CAST(round(coalesce(sum(became - was) FILTER (became > was), 0), 2) AS DOUBLE) AS growing_customers,
       CAST(round(coalesce(sum(became - was) FILTER (became < was), 0), 2) AS DOUBLE) AS shrinking_customers,
       CAST(round(coalesce(sum(-was) FILTER (became IS NULL), 0), 2) AS DOUBLE) AS pausing_customers,
       CAST(round(coalesce(sum(became), 0), 2) AS DOUBLE) AS amount
FROM pairs
WHERE month_start <= (SELECT max(month_start) FROM months)
GROUP BY month_start
