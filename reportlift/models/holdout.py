"""Train/holdout split for evaluating the row-level models."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def is_held_out() -> Column:
    """Return true on every fifth day of the month. Whole days are held out because a day's hours are correlated."""
    return expr("nvl(day(date) % 5 = 0, false)")
