"""DataFrame-to-DataFrame operators: readings, cohorts, geography, views and reports."""
