"""Reusable DataFrame operators, independent of the game tables."""
