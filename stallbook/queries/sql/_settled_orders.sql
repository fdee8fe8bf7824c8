SELECT order_id, min(report_month) AS report_month, min(delivered_date) AS settled_date,
       sum(total_before_discount)::DECIMAL(18, 2) AS settled_before,
       sum(total_after_discount)::DECIMAL(18, 2) AS settled_after
FROM settlement_lines_staged WHERE event_type = 'delivered' GROUP BY order_id
