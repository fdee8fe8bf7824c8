SELECT warehouse_name, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen, count(*) AS rows_affected,
       count(DISTINCT sku) AS skus, count(*) FILTER (most > 0) AS rows_with_units,
       if(max(most) > 0, 'error', 'warn') AS severity
FROM (SELECT *, greatest(*COLUMNS('^units_')) AS most FROM stock_daily WHERE warehouse_id IS NULL)
GROUP BY warehouse_name
