"""Data sources and sinks: tables, CSV exports, topics, warehouses and databases."""
