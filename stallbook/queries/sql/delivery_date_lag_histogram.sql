SELECT order_status, (status_date - settled_date)::INTEGER AS lag_days, count(*) AS order_count
FROM order_settlement_comparison WHERE lag_days IS NOT NULL GROUP BY ALL
