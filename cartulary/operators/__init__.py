"""Registry operators: DataFrame transformations that process all businesses at once."""
