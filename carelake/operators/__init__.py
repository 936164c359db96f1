"""DataFrame-to-DataFrame operators of the warehouse, scores, cohorts and text."""
