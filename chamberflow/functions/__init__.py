"""Column expressions: built-in Spark functions composed for notes, measures and text."""
