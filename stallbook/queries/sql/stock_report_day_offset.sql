WITH changes AS (
    SELECT s.sku, s.day, s.available - p.available AS available, s.reserved - p.reserved AS reserved,
           s.fit - p.fit AS fit
    FROM _sku_stock AS s JOIN _sku_stock AS p ON p.sku = s.sku AND p.day = s.day - 1
), compared AS (
    SELECT printf('D%+d', day - date_day) AS comparison, changes.*, units_ordered
    FROM changes JOIN sku_demand_daily USING (sku) WHERE abs(day - date_day) <= 2
    UNION ALL
    SELECT 'baseline', *, NULL FROM changes AS c ANTI JOIN sku_demand_daily AS d ON d.sku = c.sku AND date_day = day
)
SELECT comparison, count(sku) AS sku_days, avg((available < 0)::INTEGER) AS available_fell_share,
       avg((reserved > 0)::INTEGER) AS reserved_rose_share,
       if(comparison = 'baseline', NULL, count(*) FILTER (fit = 0)) AS pure_days,
       avg((reserved = units_ordered)::INTEGER) FILTER (fit = 0) AS exact_match_share
FROM (SELECT unnest(['D-2', 'D-1', 'D+0', 'D+1', 'D+2', 'baseline']) AS comparison)
LEFT JOIN compared USING (comparison) GROUP BY comparison
