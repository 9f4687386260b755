"""Logical plans: the analytical views and their registration for SQL."""
