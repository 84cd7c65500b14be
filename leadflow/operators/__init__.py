"""DataFrame-to-DataFrame jobs, grouped by concern."""
