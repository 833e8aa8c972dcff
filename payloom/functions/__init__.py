"""Column expressions shared across jobs. All use Spark built-in functions and run in the JVM.

Building a large expression takes hundreds of JVM calls, so builders that take a column name are cached.
"""
