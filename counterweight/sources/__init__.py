"""Input readers and shared storage for tables, artifacts and submissions."""
