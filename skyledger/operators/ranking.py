"""Select the top-ranked row per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def get_top_row_per_group(
    df: DataFrame, group_cols: list[Column | str], order_cols: tuple[str, ...]
) -> DataFrame:
    """Return the first row of each group, ordered by ``order_cols`` descending.

    Spark applies the top-1 limit in each task before the shuffle, so even a skewed group holding a
    third of all rows shuffles only one row per task.
    """
    rank_window = Window.partitionBy(*group_cols).orderBy(*map(F.desc, order_cols))
    return (
        df.withColumn("_rank", F.row_number().over(rank_window))
        .filter("_rank = 1")
        .drop("_rank")
    )
