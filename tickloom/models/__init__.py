"""Statistical models fitted to bars and returns."""
