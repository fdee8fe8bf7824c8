WITH sizes AS (
    SELECT snapshot_date, count(*) AS n_sku, rank() OVER (ORDER BY snapshot_date DESC) AS age
    FROM offers_staged GROUP BY snapshot_date
)
SELECT s.snapshot_date, s.n_sku, max(earlier.n_sku) AS n_sku_baseline,
       (s.n_sku < 0.8 * n_sku_baseline) IS TRUE AS is_shrunk, s.age = 1 AS is_newest
FROM sizes AS s LEFT JOIN sizes AS earlier ON earlier.age - s.age BETWEEN 1 AND 7
GROUP BY s.snapshot_date, s.n_sku, s.age
