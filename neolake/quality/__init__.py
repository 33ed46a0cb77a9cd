"""Data quality checks on staging tables and API responses. They only report and never modify staged rows."""
