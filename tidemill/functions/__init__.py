"""Column -> Column helpers; all are native Spark expressions."""
