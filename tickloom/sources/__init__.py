"""Data sources and storage: input files, topics, keyed tables and CSV archives."""
