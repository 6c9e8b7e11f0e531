"""Batch jobs that apply operators, write to the given locations and emit run reports."""
