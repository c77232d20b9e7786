"""Column expressions for stemming, IEEE arithmetic and similarity measures."""
