"""Column expressions built only from ``pyspark.sql.functions``, so they stay inside code generation."""
