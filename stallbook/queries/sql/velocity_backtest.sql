SELECT * EXCLUDE (half_life, a, n_eff, shape) FROM _replayed_velocities WHERE half_life = 60 AND a = 3
