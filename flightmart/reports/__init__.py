"""Reports on the flights view. Each takes a star schema, either persisted or derived on the fly.

A flight is delayed if it departed more than 15 minutes late. A null delay counts as on time.
"""
