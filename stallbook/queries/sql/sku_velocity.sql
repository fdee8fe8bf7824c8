SELECT sku, velocity_prior, velocity_recent,
       velocity_recent * greatest(1 - 1 / (9 * shape) - 1.96 / sqrt(9 * shape), 0) ** 3 AS velocity_recent_lo,
       velocity_recent * greatest(1 - 1 / (9 * shape) + 1.96 / sqrt(9 * shape), 0) ** 3 AS velocity_recent_hi,
       t_eff / rate AS own_share, if(n_eff >= 10, 'own', if(n_eff >= 3, 'blended', 'prior')) AS velocity_basis,
       kept_share
FROM _velocities WHERE days_back = 0 AND a = 3
