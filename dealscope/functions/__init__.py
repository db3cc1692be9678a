"""Column expressions shared by the operators.

Everything here maps a Column to a Column with built-in Spark SQL functions, so
the work stays inside whole-stage code generation; no Python runs per row.
"""
