WITH days AS (SELECT unnest(generate_series(DATE '2025-01-01', DATE '2026-07-15', INTERVAL 1 DAY))::DATE AS day),
periods AS (
    SELECT 'stock_reports' AS source, day AS period_start, day AS period_end FROM days WHERE day >= '2026-07-13'
    UNION ALL
    SELECT unnest(['goods_turnover', 'goods_realization']), date_trunc('month', day)::DATE, day
    FROM days WHERE day = last_day(day)
    UNION ALL
    SELECT 'orders_stats', day, least((day + INTERVAL 3 MONTH)::DATE - 1, DATE '2026-07-16')
    FROM days WHERE day = date_trunc('quarter', day)
), texts AS (
    SELECT 'stock_reports' AS source, split_part(_source_file, '/', -2) AS text, _source_file, _loaded_at
    FROM stock_reports
    UNION ALL SELECT 'goods_turnover', split_part(_source_file, '/', -2), _source_file, _loaded_at FROM goods_turnover
    UNION ALL SELECT 'goods_realization', trim(report_month) || '-01', _source_file, _loaded_at FROM goods_realization
    UNION ALL SELECT 'orders_stats', creationdate, _source_file, _loaded_at FROM orders_stats
), dated AS (SELECT *, TRY_CAST(text AS DATE) AS day FROM texts WHERE regexp_full_match(trim(text), '\d{4}-\d\d-\d\d'))
SELECT p.source, period_start, period_end, count(day) AS raw_rows, count(DISTINCT _source_file) AS files,
       max(_loaded_at) AS last_loaded_at,
       CASE WHEN raw_rows = 0 THEN 'missing'
            WHEN (last_loaded_at + INTERVAL 3 HOUR)::DATE <= period_end THEN 'unfinished' ELSE 'loaded' END AS status
FROM periods AS p
LEFT JOIN (FROM dated WHERE source != 'goods_turnover' OR day = last_day(day)) AS d
    ON d.source = p.source AND day BETWEEN period_start AND period_end
GROUP BY 1, 2, 3
