WITH RECURSIVE arcs AS MATERIALIZED (
    SELECT origin, target, baskets / sum(baskets) OVER (PARTITION BY origin) AS share,
           count(DISTINCT origin) OVER () AS nodes
    FROM (SELECT unnest([code_a, code_b]) AS origin, unnest([code_b, code_a]) AS target, baskets
          FROM ${product_pair_affinity})
), ranks(iteration, stock_code, neighbours, score) AS (
    SELECT 0, origin, count(*), 1 / nodes FROM arcs GROUP BY origin, nodes
    UNION ALL
    SELECT iteration + 1, target, count(*), 0.15 / CAST(nodes AS DOUBLE) + 0.85 * sum(score * share)
    FROM ranks
    JOIN arcs ON origin = stock_code
    WHERE iteration < 20
    GROUP BY iteration, target, nodes
)
SELECT stock_code, neighbours, score FROM ranks WHERE iteration = 20
