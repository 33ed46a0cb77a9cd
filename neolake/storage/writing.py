"""Output file layout shared by lake and metastore tables."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from neolake.functions import month_of

ROWS_PER_FILE = 5_000_000


def prepare_for_write(
    df: DataFrame, monthly_by: str | None = None
) -> tuple[DataFrame, Observation]:
    """Return the DataFrame to write and an observation whose ``rows`` metric holds the row count after the write.

    If ``monthly_by`` names a date column, a ``month`` partition column is appended. Rebalancing coalesces small
    partitions and splits skewed ones, and sorting by date lets readers skip row groups. Rows are counted in the write
    tasks, and Spark accepts only one attempt of each, so retries do not inflate the count.
    """
    if monthly_by:
        df = df.withColumn("month", month_of(F.col(monthly_by).cast("string"))).hint(
            "rebalance", "month"
        )
    observation = Observation()
    df = df.observe(observation, F.expr("count(*) AS rows"))
    return (
        df.sortWithinPartitions("month", monthly_by) if monthly_by else df
    ), observation
