"""Rankings, running aggregates and joins that stay parallel under heavy key skew."""
