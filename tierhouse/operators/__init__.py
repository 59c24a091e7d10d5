"""Reusable DataFrame -> DataFrame operators: cleaning, history windows, quality rules."""
