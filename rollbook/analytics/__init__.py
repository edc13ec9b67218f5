"""Organization-wide attendance, staffing and score analyses."""
