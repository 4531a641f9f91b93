"""Inspect landing files and load them into the staging table."""
