"""Data sources and sinks: input tables, the warehouse, delimited files and databases."""
