WITH placed AS (
    SELECT cutoff_date, if(n_eff >= 10, 'own', if(n_eff >= 3, 'blended', 'prior')) AS velocity_basis,
           cbrt(actual_units / predicted_units) AS root, 1 - 1 / (9 * shape) AS centre, 1.96 / sqrt(9 * shape) AS reach,
           if(root < greatest(centre - reach, 0), -1, if(root > centre + reach, 1, 0)) AS side
    FROM _replayed_velocities
    WHERE half_life = 60 AND a = 3 AND predicted_units IS NOT NULL
)
SELECT cutoff_date, velocity_basis, count(*) AS skus, count(*) FILTER (side = -1) AS skus_below,
       count(*) FILTER (side = 0) AS skus_inside, count(*) FILTER (side = 1) AS skus_above,
       skus_inside / skus AS inside_share
FROM placed GROUP BY 1, 2
