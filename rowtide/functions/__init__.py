"""Scalar and aggregate expressions that use only Spark built-in functions.

Each function takes Spark SQL expression strings (usually column names) and returns one, for use in `selectExpr`,
`where` or `F.expr`. Strings are used because wide projections are rebuilt for every micro-batch, and a string reaches
the JVM in a single call. No expression depends on the session's time zone or ANSI mode.
"""
