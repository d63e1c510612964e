"""Risk rules and the queries used to investigate their alerts."""
