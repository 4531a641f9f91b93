"""Operational monitoring for the warehouse: loads, storage growth, data freshness and analyst queries."""
