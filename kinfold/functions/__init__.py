"""Column functions for cleaning, parsing and classification using built-in Spark expressions.

They accept a column or column name, never raise on malformed input, and return the same result
regardless of the session time zone or ANSI mode.
"""

from pyspark.sql import Column

ColumnOrName = Column | str
