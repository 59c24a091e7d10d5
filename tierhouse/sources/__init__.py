"""Readers for raw tables and delimited feed lines, and writers for layer tables."""
