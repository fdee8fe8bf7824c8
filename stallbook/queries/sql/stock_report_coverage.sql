WITH reports AS (
    SELECT snapshot_date AS day, count(DISTINCT (reported_sku, warehouse_name)) AS entries,
           count(*) FILTER (is_empty_stock) AS empty
    FROM stock_levels_staged GROUP BY ALL
), calendar AS (
    SELECT *, entries IS NULL AS is_missing,
           if(is_missing, count(entries) OVER so_far, count(*) OVER so_far - count(entries) OVER so_far) AS run
    FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM reports)
    LEFT JOIN reports USING (day) WINDOW so_far AS (ORDER BY day)
)
SELECT min(day) AS run_start, max(day) AS run_end, count(*)::INTEGER AS run_days, is_missing,
       min(entries) AS entries_min, median(entries) AS entries_median, max(entries) AS entries_max,
       sum(empty) / sum(entries) AS empty_share
FROM calendar GROUP BY is_missing, run
