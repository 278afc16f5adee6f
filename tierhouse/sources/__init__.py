"""Readers and writers for warehouse tables, the audit log, control sheets and raw landing data."""
