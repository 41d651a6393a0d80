WITH RECURSIVE contents AS MATERIALIZED ${basket_contents},
sizes AS MATERIALIZED (
    SELECT count(DISTINCT invoice_no) AS all_baskets, greatest(25, (count(DISTINCT invoice_no) + 499) // 500) AS needed
    FROM contents
), held(invoice_no, codes) AS (
    SELECT invoice_no, [stock_code] FROM contents
    QUALIFY count(*) OVER (PARTITION BY stock_code) >= (SELECT needed FROM sizes)
    UNION ALL
    SELECT invoice_no, list_append(codes, stock_code) FROM held JOIN contents USING (invoice_no)
    WHERE stock_code > codes[-1]
    QUALIFY count(*) OVER (PARTITION BY codes, stock_code) >= (SELECT needed FROM sizes)
)
SELECT codes, CAST(len(codes) AS INTEGER) AS set_size, count(*) AS baskets,
       count(*) / (SELECT all_baskets FROM sizes) AS support
FROM held
GROUP BY codes
