"""Silver tier: one cleaned, typed row per order line, in a versioned table partitioned by category."""
