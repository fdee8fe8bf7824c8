WITH counted AS (
    SELECT snapshot_date AS day, reported_sku AS printed, cluster_name AS cluster, sum(units) AS fit,
           sum(if(is_return_warehouse, units, 0)) AS at_returns
    FROM stock_levels_staged
    LEFT JOIN (FROM warehouse_dimension QUALIFY warehouse_id = min(warehouse_id) OVER (PARTITION BY warehouse_name))
        USING (warehouse_name)
    WHERE stock_type = 'FIT' AND snapshot_date IN (SELECT report_date FROM turnover_monthly_fact)
    GROUP BY ALL
), paired AS (
    SELECT coalesce(report_date, day) AS report_date, coalesce(sku, printed) AS label,
           coalesce(cluster_name, cluster) AS cluster_name, units_on_stock AS reported_units, fit, at_returns,
           coalesce(report_date, day) IN (SELECT snapshot_date FROM stock_levels_staged) AS has_report
    FROM turnover_monthly_fact FULL JOIN counted
        ON report_date = day AND sku IS NOT DISTINCT FROM printed AND cluster_name IS NOT DISTINCT FROM cluster
)
SELECT report_date, label, cluster_name, reported_units, if(has_report, coalesce(fit, 0), NULL)::BIGINT AS stock_units,
       if(has_report, coalesce(at_returns, 0), NULL)::BIGINT AS returns_units,
       reported_units - stock_units AS difference,
       CASE WHEN NOT has_report THEN 'no_stock_report' WHEN reported_units IS NULL THEN 'not_reported'
            WHEN difference = 0 THEN 'agrees' ELSE 'differs' END AS verdict
FROM paired
