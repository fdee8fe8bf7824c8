-- The elements of each JSON array of an order.
SELECT order_id, part, generate_subscripts(elements, 1)::INTEGER - 1 AS position, unnest(elements) AS element
FROM (
    SELECT id AS order_id,
           unnest(['items', 'commissions', 'payments', 'subsidies']) AS part,
           TRY_CAST(unnest([items, commissions, payments, subsidies]) AS JSON) -> '$[*]' AS elements
    FROM _latest_orders
)
