"""Entity resolution for object ids. Objects are renumbered and renamed over time, so a shared name links two ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from neolake.functions import clean_text
from neolake.operators import lookup
from neolake.operators.components import connected_components
from neolake.scratch import materialize


def resolve_object_identities(daily: DataFrame, catalog: DataFrame) -> DataFrame:
    """Map each id to ``object_key``, the lowest id in its connected component, with the component's id and name counts.

    Ids that share a name are linked to the lowest of them rather than pairwise, so edges never outnumber input rows.
    """
    combined = (
        daily.select("id", "name")
        .union(catalog.select("id", "name"))
        .filter("id IS NOT NULL")
    )
    id_name_pairs = materialize(
        combined.withColumn("name", F.nullif(clean_text("name"), F.lit(""))).distinct()
    )
    min_ids = (
        id_name_pairs.filter("name IS NOT NULL")
        .groupBy("name")
        .agg(F.min("id").alias("first_id"))
    )
    roots = connected_components(
        lookup(id_name_pairs, min_ids, ["name"], "inner").select("id", "first_id")
    )

    # Attribute each name to its lowest id so that it is counted once per component.
    name_counts = id_name_pairs.select("id", F.lit(0).alias("n_names")).union(
        min_ids.select("first_id", F.lit(1))
    )
    members = materialize(
        name_counts.groupBy("id")
        .agg(F.sum("n_names").alias("n_names"))
        .join(roots.withColumnRenamed("node", "id"), "id", "left")
        .withColumn("object_key", F.coalesce("root", "id"))
    )
    components = members.groupBy("object_key").agg(
        F.count("*").alias("n_ids"), F.sum("n_names").alias("n_names")
    )
    return lookup(members.select("id", "object_key"), components, ["object_key"])
