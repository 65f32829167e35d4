"""Output sinks: atomically updated tables and CSV files."""
