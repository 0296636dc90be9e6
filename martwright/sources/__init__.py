"""Data sources and sinks: change feeds, databases, CSV files and the warehouse directory."""
