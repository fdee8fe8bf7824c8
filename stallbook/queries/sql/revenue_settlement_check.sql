SELECT report_month, count(*) AS order_count, count(*) - count(line_count) AS orders_missing_in_fact,
       sum(settled_before)::DECIMAL(18, 2) AS settlement_total, sum(amount)::DECIMAL(18, 2) AS fact_total,
       if(settlement_total = 0, fact_total * 0, (fact_total - settlement_total) / settlement_total) AS gap_share,
       (abs(gap_share) > 0.03) IS TRUE AS is_drifting, is_drifting OR orders_missing_in_fact > 0 AS is_flagged
FROM _settled_orders
LEFT JOIN (SELECT order_id, count(*) AS line_count, sum(worth[4]) AS amount FROM _line_worth
           WHERE delivered_date IS NOT NULL AND is_test_order IS FALSE GROUP BY ALL) USING (order_id)
GROUP BY report_month
