"""Output sinks: CSV folders, result tables and keyed tables."""
