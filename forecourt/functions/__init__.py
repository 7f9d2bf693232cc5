"""Row-level SQL expression builders.

Each function takes column names or SQL expressions and returns a Spark SQL expression string for
use in `selectExpr`, `where`, `F.expr` or `spark.sql`. A string reaches the JVM in one Py4J call,
whereas each `Column` operator needs several, which adds up for rules this large.
"""
