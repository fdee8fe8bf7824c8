WITH today AS (SELECT max(latest_snapshot_date) AS day FROM stock_sku_daily_fact),
costs AS (
    SELECT sku, arg_max(unit_cost, valid_from) AS cost FROM unit_costs_staged, today
    WHERE day BETWEEN valid_from AND coalesce(valid_to, 'infinity') GROUP BY sku
), sizes AS (
    SELECT model_colour_code, a.size, count(*) FILTER (is_restock_candidate) AS candidate_skus,
           coalesce(sum(units_kept_horizon), 0) AS gross_units,
           coalesce(sum(units_available_sod), 0)::BIGINT AS units_on_hand,
           greatest(gross_units - units_on_hand, 0) AS net_units, max(cost) AS dearest
    FROM restock_report JOIN sku_code_attributes AS a USING (sku) LEFT JOIN costs USING (sku)
    WHERE model_colour_code IS NOT NULL GROUP BY 1, 2
)
SELECT * EXCLUDE (dearest), net_units / nullif(run_units, 0) AS size_share, dearest AS unit_cost,
       net_units * dearest AS batch_cost
FROM sizes
JOIN (SELECT model_colour_code, sum(net_units) AS run_units FROM sizes GROUP BY 1 HAVING sum(candidate_skus) > 0)
    USING (model_colour_code)
