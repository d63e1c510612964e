"""Data quality checks, validation verdicts and reports for staged rows."""
