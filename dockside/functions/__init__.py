"""Column expressions. All run in the JVM and are independent of the session time zone and ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a single-row generator so the optimizer cannot inline it into later filters."""
    return F.explode(F.array(expr))
