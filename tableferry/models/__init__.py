"""Models trained on the mapping and the migration log."""
