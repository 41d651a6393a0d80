WITH offers AS (
    SELECT 1 AS offer_no, * FROM ${candidate_figures}
    UNION ALL
    SELECT 2, * FROM (WITH invoice_lines AS ${feed_as_lines} SELECT * FROM ${candidate_figures})
    UNION ALL
    SELECT 3, * FROM (WITH invoice_lines AS ${upserted_lines} SELECT * FROM ${candidate_figures})
)
SELECT * FROM (
    WITH RECURSIVE attempts (attempt_no, rows_read, fact_rows, status, served_rows, served_amount) AS (
        SELECT 0, 0::BIGINT, 0::BIGINT, '', 0::BIGINT, 0::DOUBLE
        UNION ALL
        SELECT offer_no, offers.rows_read, offers.fact_rows,
               CASE WHEN offers.fact_rows = 0 THEN 'empty'
                    WHEN 100 * offers.fact_rows < 95 * offers.rows_read THEN 'undated'
                    WHEN 100 * offers.fact_rows < 90 * served_rows THEN 'shrunk'
                    ELSE 'published' END AS outcome,
               IF(outcome = 'published', offers.fact_rows, served_rows),
               IF(outcome = 'published', amount, served_amount)
        FROM attempts
        JOIN offers ON offer_no = attempt_no + 1
    )
    SELECT * FROM attempts WHERE attempt_no > 0
)
