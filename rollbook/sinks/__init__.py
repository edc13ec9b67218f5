"""Output sinks: report CSV files and stored tables that remain intact after a failed write."""
