"""Data sources and sinks: files, tables, live catalogs and remote databases."""
