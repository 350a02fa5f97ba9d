"""Column expressions shared by the operators (all Spark built-ins)."""
