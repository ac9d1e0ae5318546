"""Column expressions shared by the operators.

All are built from Spark's own SQL functions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""
