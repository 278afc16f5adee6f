"""Rental housing star schema: source feeds, the fact table, and downstream reports and models."""
