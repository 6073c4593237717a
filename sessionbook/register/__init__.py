"""Build the register from feed rows: aggregation, listing enrichment, merge and history."""
