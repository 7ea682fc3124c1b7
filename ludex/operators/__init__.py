"""Reusable DataFrame transformations; column names are arguments, nothing is collected."""
