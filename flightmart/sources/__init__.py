"""Storage I/O for input tables, landing files, persisted tables and scratch space."""
