SELECT order_id, count(line_index) AS lines_count, sum(fee_total)::DECIMAL(18, 2) AS allocated,
       sum(fee_amount)::DECIMAL(18, 2) AS reported,
       (coalesce(reported, 0) - coalesce(allocated, 0))::DECIMAL(18, 2) AS difference
FROM (SELECT * FROM order_fee_allocation UNION ALL BY NAME SELECT * FROM order_fees_staged)
GROUP BY order_id HAVING difference != 0
