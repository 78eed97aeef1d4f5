"""Reusable DataFrame operators: keep-first, windows, exact sampling, connected components, gates."""
