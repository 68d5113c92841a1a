"""Column expressions for money, dates, labels and JSON and CSV parsing."""
