"""Column expressions that use only built-in Spark functions, so they run in generated JVM code.

The most widely used expressions are SQL strings, defined as constants or built by `*_sql` functions. Spark parses a
string in one call, whereas each step of a `Column` expression takes about a dozen calls from Python to the JVM.
"""
