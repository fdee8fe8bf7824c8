SELECT sku, snapshot_date AS day, sum(units_available) AS available, sum(units_freeze) AS reserved,
       sum(units_fit) AS fit
FROM stock_daily GROUP BY ALL
