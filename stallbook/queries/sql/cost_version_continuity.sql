SELECT sku, v.valid_from, v.valid_to, min(later.valid_from) AS next_valid_from,
       CASE sign(next_valid_from - v.valid_to - 1) WHEN 1 THEN 'gap before next version'
            WHEN -1 THEN 'overlaps next version' ELSE 'open-ended version followed by another' END AS problem
FROM unit_costs_staged AS v JOIN unit_costs_staged AS later USING (sku)
WHERE later.valid_from > v.valid_from
GROUP BY 1, 2, 3 HAVING next_valid_from - 1 IS DISTINCT FROM v.valid_to
