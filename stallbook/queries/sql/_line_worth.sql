-- The buyer, marketplace, cashback and full price of the units that were not refused.
SELECT o.*, list_transform(
    [price_buyer_total, price_marketplace_total, cashback_total,
     price_buyer_total + coalesce(price_marketplace_total, 0)],
    lambda price: if(o.units_ordered = 0, price * 0,
        ((price * 1000)::BIGINT * (o.units_ordered - units_rejected) // o.units_ordered) * 0.001)::DECIMAL(18, 2)
) AS worth
FROM order_line_outcomes AS o JOIN order_lines_staged USING (order_id, line_index)
