"""Idempotent batch jobs that connect the operators to their inputs and outputs."""
