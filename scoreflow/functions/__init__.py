"""Column expressions composed from built-in Spark functions, without Python UDFs."""
