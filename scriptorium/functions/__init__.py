"""Column functions: each maps Columns to a Column and stays inside the JVM."""
