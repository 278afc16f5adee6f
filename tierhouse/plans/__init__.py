"""Loads that read and write warehouse tables. Each is audited, atomic and idempotent."""
