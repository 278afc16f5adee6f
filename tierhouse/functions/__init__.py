"""Column expressions and naming helpers. All expressions compile to built-in Spark functions."""
