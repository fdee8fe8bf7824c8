SELECT order_id, line_index, sku, delivered_date,
       count(*) FILTER (valid_from <= delivered_date AND (valid_to IS NULL OR delivered_date <= valid_to))
           AS cost_versions
FROM order_line_outcomes LEFT JOIN unit_costs_staged USING (sku)
WHERE delivered_date IS NOT NULL AND units_delivered > 0
GROUP BY ALL HAVING cost_versions != 1
