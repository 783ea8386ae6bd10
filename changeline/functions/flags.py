"""The bot flag rule shared by the rollup and the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def bot_flag(bot) -> Column:
    """``'0'`` only for the exact text ``'false'``; ``'1'`` otherwise, null included."""
    b = F.col(bot) if isinstance(bot, str) else bot
    return F.when(b == F.lit("false"), F.lit("0")).otherwise(F.lit("1"))


def is_bot_change(bot) -> Column:
    """Boolean form of :func:`bot_flag`, never null."""
    return bot_flag(bot) == F.lit("1")
