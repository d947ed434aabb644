"""Reusable DataFrame operators: profiling, features, running sums, models and evaluation."""
