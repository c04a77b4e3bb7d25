"""DataFrame-to-DataFrame steps: extraction, totals, outliers, star schema, checks."""
