"""SQL expression builders shared by the sources and operators, using only Spark built-in functions.

They take and return SQL strings for use with ``selectExpr`` or ``F.expr``, so each expression is sent to the JVM
in a single Py4J call. With ``Column`` methods, the parsers alone need thousands of calls and about a second per plan.
Only column names, constants and validated dates are interpolated into the SQL, never tickers or other free text.
"""
