"""Stream denormalized sales records into a star schema, maintain it and generate reports."""

__version__ = "0.1.0"
