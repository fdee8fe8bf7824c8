"""Scalar and aggregate SQL expression builders.

Every function here takes and returns Spark SQL expression strings, so it can be used in `exprs`, `where`,
`selectExpr` and `spark.sql`. All expressions are evaluated in the JVM.
"""
