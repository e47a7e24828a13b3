"""Storage layer: scratch space, persisted tables and document folders."""
