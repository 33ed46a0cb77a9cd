"""Read-only load plans and dry runs: the days, windows, pages and rows that a run would load."""
