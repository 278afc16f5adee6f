"""Read-only reports on loads, files, schemas and data quality."""
