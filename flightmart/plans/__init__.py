"""Multi-step jobs that build, correct, aggregate and maintain a stored warehouse.

Each job commits its tables atomically on completion, so an interrupted job is safe to rerun.
"""
