"""The report service, which turns queue messages into CSV files and ledger updates."""
