WITH dense AS (
    SELECT snapshot_date, sku, warehouse_id, reported_sku, reported_sku IS NOT NULL AS is_reported,
           coalesce(COLUMNS('^units_'), 0)
    FROM (SELECT sku, warehouse_id, min(snapshot_date) AS since FROM stock_daily GROUP BY ALL)
    JOIN (SELECT DISTINCT snapshot_date FROM stock_daily) ON snapshot_date >= since AND warehouse_id IS NOT NULL
    LEFT JOIN stock_daily USING (snapshot_date, sku, warehouse_id)
), stocked AS (
    SELECT sku, warehouse_id, snapshot_date AS day FROM dense WHERE units_fit > 0
)
SELECT d.*, earlier.day AS last_stocked_date, later.day AS next_stocked_date
FROM dense AS d
ASOF LEFT JOIN stocked AS earlier
    ON earlier.sku = d.sku AND earlier.warehouse_id = d.warehouse_id AND d.snapshot_date >= earlier.day
ASOF LEFT JOIN stocked AS later
    ON later.sku = d.sku AND later.warehouse_id = d.warehouse_id AND d.snapshot_date < later.day
