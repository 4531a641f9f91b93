"""Column expressions that implement the business rules. They use only Spark built-ins and never raise."""
