"""Jobs over the stored tables. Each takes (spark, base, ...) and returns a DataFrame."""
