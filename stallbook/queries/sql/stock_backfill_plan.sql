WITH paths AS (
    SELECT _source_file AS path FROM stock_reports
    UNION SELECT file_path FROM landing_files
    WHERE starts_with(file_path, 'stock_reports/') AND ends_with(file_path, '/stocks_on_warehouses.csv')
)
SELECT report_date, (row_number() OVER (ORDER BY report_date))::INTEGER AS request_no
FROM (SELECT unnest(generate_series(DATE '2025-02-01', DATE '2026-07-15', INTERVAL 1 DAY))::DATE AS report_date)
ANTI JOIN paths ON string_split(path, '/')[-2] = report_date::TEXT
