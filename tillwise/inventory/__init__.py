"""Product demand and stock coverage analysis."""
