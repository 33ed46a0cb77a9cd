"""MERGE (upsert) for table formats without native support."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"


def merge(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    *,
    update_if: Column | None = None,
    insert: bool = True,
) -> DataFrame:
    """Return the result of upserting ``source`` into ``target`` on a non-null key.

    Matched rows that satisfy ``update_if`` are updated with every ``source`` column, including nulls. The condition
    can reference the target and source rows as the structs ``old`` and ``new``. Unmatched source rows are inserted
    if ``insert`` is set. Duplicate source keys raise an error, as in SQL.

    The result has the target's columns, then ``action`` (inserted, updated or kept), ``old`` and ``new``.
    """
    target_cols = [name for name in target.columns if name not in key]
    source_cols = [name for name in source.columns if name not in key]
    duplicate_error = F.raise_error(
        F.concat(F.lit("Several source rows for the key "), F.to_json(F.struct(*key)))
    )
    source_row = F.when(F.count("*") > 1, duplicate_error).otherwise(
        F.first(F.struct(*source_cols))
    )
    joined = target.select(*key, F.struct(*target_cols).alias("old")).join(
        source.groupBy(*key).agg(source_row.alias("new")),
        list(key),
        "full" if insert else "left",
    )

    should_update = (
        F.isnotnull("new") if update_if is None else F.isnotnull("new") & update_if
    )
    action = (
        F.when(F.isnull("old"), INSERTED).when(should_update, UPDATED).otherwise(KEPT)
    )
    exprs = {name: f"old.`{name}`" for name in target_cols}
    exprs.update(
        {
            name: f"IF(action = '{KEPT}', old.`{name}`, new.`{name}`) AS `{name}`"
            for name in source_cols
        }
    )
    output_cols = [exprs.get(name, f"`{name}`") for name in target.columns]
    return joined.withColumn("action", action).selectExpr(
        *output_cols, "action", "old", "new"
    )
