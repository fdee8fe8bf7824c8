WITH prices AS (
    SELECT order_id, position, price ->> 'type' AS kind,
           TRY_CAST(price ->> 'costPerItem' AS DECIMAL(18, 2)) AS per_item,
           TRY_CAST(price ->> 'total' AS DECIMAL(18, 2)) AS total
    FROM (SELECT *, unnest(element -> '$.prices[*]') AS price FROM _order_elements WHERE part = 'items')
)
SELECT order_id,
       position AS line_index,
       concat(order_id, '-', position) AS order_line_key,
       element ->> 'shopSku' AS sku,
       element ->> 'marketSku' AS market_sku,
       element ->> 'offerName' AS product_name,
       TRY_CAST(element ->> 'count' AS BIGINT) AS units_ordered,
       TRY_CAST(element ->> '$.warehouse.id' AS BIGINT) AS warehouse_id,
       element ->> '$.warehouse.name' AS warehouse_name,
       TRY_CAST(element ->> 'bidFee' AS DECIMAL(18, 2)) AS bid_fee,
       max(per_item) FILTER (kind = 'BUYER') AS price_buyer_per_item,
       max(total) FILTER (kind = 'BUYER') AS price_buyer_total,
       max(total) FILTER (kind = 'MARKETPLACE') AS price_marketplace_total,
       max(total) FILTER (kind = 'CASHBACK') AS cashback_total
FROM _order_elements LEFT JOIN prices USING (order_id, position)
WHERE part = 'items'
GROUP BY ALL
