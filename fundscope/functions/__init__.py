"""Column expressions shared by the operators.

Every function here takes and returns :class:`pyspark.sql.Column` objects, so
it compiles into the surrounding whole-stage code instead of running Python.
"""
