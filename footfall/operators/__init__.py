"""Reusable, skew-tolerant DataFrame operators: no single key has to fit in one task."""
