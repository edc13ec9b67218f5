"""Data quality checks that explain missing, duplicate or inconsistent report rows."""
