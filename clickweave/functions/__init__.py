"""Column functions: scalar rules built from Spark's JVM-side expressions."""
