"""Data sources and storage: files, tables and the shared scratch folder."""
