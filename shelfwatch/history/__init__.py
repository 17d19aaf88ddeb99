"""Price, sales, stock and rating analytics over the stored history."""
