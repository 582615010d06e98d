"""DataFrame-to-DataFrame operators: the central fact, the indicator views,
snapshot comparisons, audits and dashboard reports."""
