-- The daily fact as it stands today (days_back 0) and at each backtest cut-off, under each half-life tried.
WITH dated AS (
    SELECT days_back, half_life, sku, date_day, units_ordered, units_kept, units_in_flight,
           if(days_back = 0, latest_snapshot_date, latest_demand_date - days_back) AS stock_end,
           latest_demand_date - days_back AS demand_end,
           (date_day <= stock_end AND is_in_stock AND is_demand_known) IS TRUE AS is_evidence
    FROM (SELECT *, unnest(if(days_back IN (60, 120, 180, 240, 300), [30, 60, 120], [60])) AS half_life
          FROM (SELECT *, unnest([0, 60, 120, 180, 210, 240, 270, 300]) AS days_back FROM stock_sku_daily_fact))
    WHERE days_back = 0 OR date_day <= demand_end
)
SELECT *, date_trunc('month', date_day)::DATE AS month_start, (demand_end - INTERVAL 1 YEAR)::DATE AS year_ago,
       if(is_evidence, 0.5 ** ((row_number() OVER (
           PARTITION BY days_back, half_life, sku, is_evidence ORDER BY date_day DESC) - 1) / half_life), 0) AS w,
       if(is_evidence AND date_day <= year_ago, 0.5 ** ((year_ago - date_day) / half_life), 0) AS w_ly,
       is_evidence AND date_day > demand_end - 180 AS is_recent,
       is_evidence AND date_day > stock_end + 60 - INTERVAL 1 YEAR
           AND date_day <= stock_end + 180 - INTERVAL 1 YEAR AS is_season
FROM dated
