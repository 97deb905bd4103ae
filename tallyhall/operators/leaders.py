"""Top-k selection per group, and flags for rows with the maximum or minimum value."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, row_number

from tallyhall.operators.ordered import Order, add_row_numbers


def top_k(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with their row number in `place`.

    For a small `k`, Spark applies the limit in every task before the shuffle, so no task receives an entire
    skewed group. That optimization does not apply to a larger `k`, so rows are numbered in blocks instead.
    """
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            "place",
            row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
        )
    else:
        ranked = add_row_numbers(df, group_cols, order_by, "place")
    return ranked.filter(col("place") <= k).withColumn(
        "place", col("place").cast("int")
    )


def mark_extreme(
    df: DataFrame,
    output_col: str,
    value_col: str,
    agg_func: Callable[[str], Column] = F.max,
) -> DataFrame:
    """Add a boolean column flagging every row tied for the maximum value, or the minimum with `F.min`.

    `df` is read twice, once for the aggregate, so materialize it if it is expensive to compute.
    """
    return df.withColumn(
        output_col,
        coalesce(col(value_col) == df.select(agg_func(value_col)).scalar(), lit(False)),
    )
