SELECT *, if(settled_before = 0, COLUMNS('^cand_(.*)') * 0,
    (((COLUMNS('^cand_(.*)') - settled_before) * 100)::BIGINT * 100000 // (settled_before * 100)::BIGINT) * 0.001
)::DECIMAL(18, 2) AS "gap_pct_\1"
FROM (
    SELECT coalesce(report_month, strftime(status_date, '%Y-%m')) AS year_month, count(*) AS order_count,
           count(*) - count(settled_before) AS orders_missing_in_settlement,
           count(*) - count(cand_buyer) AS orders_missing_in_orders,
           sum(COLUMNS('^(settled_before|settled_after|cand_)'))::DECIMAL(18, 2)
    FROM order_settlement_comparison GROUP BY 1
)
