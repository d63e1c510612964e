"""Exact and approximate metrics over the warehouse tables."""
