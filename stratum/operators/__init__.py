"""Reusable table operators: relational helpers, merges, history, quality, governance."""
