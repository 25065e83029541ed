"""DataFrame-to-DataFrame steps: quality checks, cleaning, features, reports, models, drift."""
