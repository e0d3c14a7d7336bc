"""Statistical models fitted to ratings and review text."""
