"""Clean staging data for the warehouse: deduplicate and drop rows without an object id or a valid date."""

from pyspark.sql import DataFrame

from neolake.functions import valid_day
from neolake.operators import newest_per_key
from neolake.schemas import CATALOG, DAILY


def dated(daily: DataFrame) -> DataFrame:
    """Keep rows with a valid ``date`` and add the parsed date as ``approach_day``."""
    return daily.withColumn("approach_day", valid_day("date")).filter(
        "approach_day IS NOT NULL"
    )


def filter_identified_rows(daily: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a valid date, without deduplicating."""
    return dated(daily.filter("id IS NOT NULL"))


def approaches(daily: DataFrame) -> DataFrame:
    """Return the latest staged row for each object and day."""
    return newest_per_key(filter_identified_rows(daily), DAILY.key)


def catalogued(catalog: DataFrame) -> DataFrame:
    """Return the latest catalog staging row for each object."""
    return newest_per_key(catalog.filter("id IS NOT NULL"), CATALOG.key)
