"""Query plan helpers that let the operators scale to large and skewed data."""
