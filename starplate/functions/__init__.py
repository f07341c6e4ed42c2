"""Column expressions composed from Spark's built-in functions.

Inputs are column names or SQL expressions. Each function passes Spark a single complete expression, so
a rule over 25 columns costs one JVM call instead of hundreds.
"""
