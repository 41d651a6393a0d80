WITH contents AS (SELECT *, count(*) OVER (PARTITION BY stock_code) AS support FROM ${basket_contents}),
pairs AS (
    SELECT a.stock_code AS code_a, b.stock_code AS code_b, count(*) AS baskets, a.support AS baskets_a,
           b.support AS baskets_b
    FROM contents AS a
    JOIN contents AS b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code
    GROUP BY ALL
    HAVING count(*) >= 5
)
SELECT *, baskets / baskets_a AS confidence_ab, baskets / baskets_b AS confidence_ba,
       baskets * (SELECT count(DISTINCT invoice_no) FROM contents) / (baskets_a * baskets_b) AS lift
FROM pairs
