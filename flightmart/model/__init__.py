"""The star schema: flight facts, three dimensions, their histories, and the view that joins them."""
