"""Deterministic generation of synthetic batches of any size."""
