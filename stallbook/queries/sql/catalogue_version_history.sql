WITH states AS (
    SELECT s.sku, d.snapshot_date,
           {is_deleted: o.sku IS NULL, product_name: product_name, basic_price: basic_price, card_status: card_status,
            is_archived: is_archived, market_category_name: market_category_name} AS state
    FROM (SELECT sku, min(snapshot_date) AS first_seen FROM offers_staged GROUP BY sku) AS s
    JOIN (SELECT DISTINCT snapshot_date FROM offers_staged) AS d ON d.snapshot_date >= s.first_seen
    LEFT JOIN offers_staged AS o ON o.sku = s.sku AND o.snapshot_date = d.snapshot_date
), changes AS (
    SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY sku ORDER BY snapshot_date)
)
SELECT sku, snapshot_date AS valid_from, lead(snapshot_date) OVER history AS valid_to,
       (row_number() OVER history)::INTEGER AS version_no, state.*
FROM changes WINDOW history AS (PARTITION BY sku ORDER BY snapshot_date)
