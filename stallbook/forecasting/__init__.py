"""Sales velocity estimates, restock recommendations, and backtesting and fitting of their parameters."""
