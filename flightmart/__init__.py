"""A flight-operations warehouse on PySpark: load, model, validate and report on flight records."""
