"""Data sources and sinks: input tables, CSV deliveries, scratch space and published releases."""
