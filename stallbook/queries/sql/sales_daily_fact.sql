SELECT delivered_date, sku, count(DISTINCT order_id) AS sku_orders_count, count(*) AS lines_count,
       sum(units_delivered)::BIGINT AS units_delivered,
       sum(COLUMNS('^(revenue|fee_|bid_fee|cogs|contribution_margin)'))::DECIMAL(18, 2)
FROM order_lines_fact
WHERE delivered_date IS NOT NULL AND units_delivered > 0 AND is_test_order IS NOT TRUE
GROUP BY delivered_date, sku
