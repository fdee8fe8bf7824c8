WITH grid AS (
    SELECT half_life, unnest([1, 3, 10]) AS a FROM (SELECT unnest([30, 60, 120]) AS half_life)
), scored AS (
    SELECT half_life, a, actual_units AS y, predicted_units AS m FROM _replayed_velocities WHERE m > 0 AND y >= 0
)
SELECT half_life AS half_life_days, a AS prior_units, count(y) AS scored_rows,
       avg(2 * (y * ln(greatest(y, 1) / m) - y + m)) AS poisson_deviance, avg(abs(y - m)) AS mean_abs_error,
       row_number() OVER (ORDER BY round(poisson_deviance, 9), half_life, a) = 1 AS is_best
FROM grid LEFT JOIN scored USING (half_life, a) GROUP BY half_life, a
