"""Binary features: always the integer 1 or 0, never null."""

from pyspark.sql import Column
from pyspark.sql.functions import when


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def differs_flag(left: Column, right: Column) -> Column:
    """Return 0 if both values are non-null and equal, otherwise 1. Two nulls count as different."""
    return 1 - flag(left == right)
