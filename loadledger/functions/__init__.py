"""Column expressions that use only Spark built-ins and are independent of the session time zone.

Static expressions are written as SQL strings, which take one JVM call to build rather than hundreds.
"""
