WITH sides AS (
    SELECT *, list_sum(list_value(*COLUMNS('^units_'))) AS units FROM (
        SELECT *, 1 AS side FROM inventory_daily_fact
        UNION ALL BY NAME SELECT *, if(warehouse_id IS NULL, 0, -1) AS side FROM stock_daily)
), alive AS (
    SELECT snapshot_date, count(since) AS pairs_alive
    FROM (SELECT DISTINCT snapshot_date FROM stock_daily)
    LEFT JOIN (SELECT min(snapshot_date) AS since FROM stock_daily WHERE warehouse_id IS NOT NULL
               GROUP BY sku, warehouse_id) ON since <= snapshot_date
    GROUP BY ALL
), surplus AS (
    SELECT snapshot_date, greatest(*COLUMNS('^units_')) = 0 AS keeps_every_unit
    FROM (SELECT snapshot_date, abs(sum(side * COLUMNS('^units_'))) FROM sides GROUP BY snapshot_date)
)
SELECT snapshot_date, count(is_reported) AS fact_rows, count(*) FILTER (is_reported) AS reported_rows, pairs_alive,
       sum(if(side = 1, units, 0))::BIGINT AS fact_units, sum(if(side = -1, units, 0))::BIGINT AS resolved_units,
       sum(if(side = 0, units, 0))::BIGINT AS excluded_units, fact_rows = pairs_alive AS is_dense, keeps_every_unit
FROM sides JOIN alive USING (snapshot_date) JOIN surplus USING (snapshot_date)
GROUP BY snapshot_date, pairs_alive, keeps_every_unit
