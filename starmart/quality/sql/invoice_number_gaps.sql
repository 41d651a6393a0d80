WITH numbers AS (
    SELECT TRY_CAST(regexp_extract(invoiceno, '^[\s\v]*[A-Za-z]*(\d{1,18})[\s\v]*$', 1)
                    AS BIGINT) AS number,
           count(invoice_date) > 0 AS is_loaded
    FROM ${converted_lines}
    GROUP BY ALL
), gaps AS (
    SELECT lag(number) OVER (ORDER BY number) + 1 AS first_missing, number - 1 AS last_missing
    FROM numbers
    WHERE is_loaded
    QUALIFY first_missing <= last_missing
)
SELECT gaps.*, last_missing - first_missing + 1 AS missing, count(number) AS undated
FROM gaps
LEFT JOIN numbers ON number BETWEEN first_missing AND last_missing
GROUP BY ALL
