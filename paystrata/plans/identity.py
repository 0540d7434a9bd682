"""People listed under several employee ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.functions.columns import text_key
from paystrata.operators.components import connected_components


def spaced_key(text: str) -> Column:
    """Text in lower case without outer white space and with single inner spaces; NULL when nothing is left."""
    return F.nullif(F.regexp_replace(text_key(text), r"\s+", " "), F.lit(""))


def identity_groups(employees: DataFrame) -> DataFrame:
    """Employee ids that belong to one person, with the smallest id and the size of their group.

    Ids are linked by the same e-mail address, or by the same name and hire
    date; links carry on. Ids sharing a value are linked to the smallest of
    them, so a value shared by many costs one link each, not all pairs.
    """
    email = F.struct(spaced_key("email").alias("text"), F.lit(None).cast("date").alias("day"))
    name = F.struct(spaced_key("full_name").alias("text"), F.col("hire_date").alias("day"))
    values = employees.select("employee_id", F.posexplode(F.array(email, name)).alias("kind", "value")).filter(
        F.col("value.text").isNotNull() & ((F.col("kind") == 0) | F.col("value.day").isNotNull())
    )
    shared = values.groupBy("kind", "value").agg(F.min("employee_id").alias("a"), F.max("employee_id").alias("_last"))
    shared = shared.filter(F.col("a") < F.col("_last")).drop("_last")
    links = values.join(shared, ["kind", "value"]).select("a", F.col("employee_id").alias("b"))
    found = connected_components(links)
    sizes = found.groupBy("component").agg((F.count(F.lit(1)) + 1).alias("group_size"))
    members = found.unionByName(sizes.select(F.col("component").alias("node"), "component"))
    return members.join(sizes, "component").select(
        F.col("node").alias("employee_id"), F.col("component").alias("person_id"), "group_size"
    )
