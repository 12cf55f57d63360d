"""Greedy set cover of each cohort by its anchors, computed in a few passes.

Selecting one anchor per pass would need as many passes as the longest anchor list. Instead, each pass takes
a complete candidate order and counts each anchor's patients, grouped by their first covering anchor. These
counts, whose number depends only on the dictionary, validate the order up to its first error and produce an
improved one. The fixed point of this iteration is exactly the greedy order.
"""

from collections import Counter, defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phenoloom.operators.cohorts import collect_matched_anchors
from phenoloom.operators.joins import lookup_join
from phenoloom.sources.scratch import materialize
from phenoloom.sources.tables import create_local_dataframe

AnchorOrders = dict[str, list[str]]


def greedy_cover(events: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Rank each phenotype's anchors by newly covered patients (``added``), omitting anchors that add none."""
    patterns = materialize(
        collect_matched_anchors(events, dictionary)
        .groupBy("phenotype", "matched")
        .count()
    )
    orders: AnchorOrders = {}
    while (
        next_orders := _suggest_orders(_with_first_covering_anchor(patterns, orders))
    ) != orders:
        orders = next_orders
    step = F.array_position("guess", F.col("first")).cast("int")
    return (
        _with_first_covering_anchor(patterns, orders)
        .groupBy("phenotype", step.alias("step"), F.col("first").alias("anchor"))
        .agg(F.sum("count").alias("added"))
        .withColumn(
            "covered",
            F.sum("added").over(Window.partitionBy("phenotype").orderBy("step")),
        )
    )


def _with_first_covering_anchor(patterns: DataFrame, orders: AnchorOrders) -> DataFrame:
    """Add each pattern's ``first`` covering anchor according to ``orders``, falling back to lexicographic order."""
    orders_df = create_local_dataframe(
        patterns.sparkSession, orders.items(), "phenotype string, guess array<string>"
    )
    first_anchor = F.coalesce(
        F.get(F.array_intersect("guess", "matched"), 0), F.get("matched", 0)
    )
    return lookup_join(patterns, orders_df, "phenotype", "left").withColumn(
        "first", first_anchor
    )


def _suggest_orders(assigned_patterns: DataFrame) -> AnchorOrders:
    counts_df = (
        assigned_patterns.withColumn("anchor", F.explode("matched"))
        .groupBy("phenotype", "first", "anchor")
        .sum("count")
    )
    counts: dict[str, dict[str, Counter]] = defaultdict(lambda: defaultdict(Counter))
    for phenotype, first_anchor, anchor, patient_count in counts_df.collect():
        counts[phenotype][first_anchor][anchor] = patient_count
    return {
        phenotype: _greedy_order(counts_by_first_anchor)
        for phenotype, counts_by_first_anchor in counts.items()
    }


def _greedy_order(counts_by_first_anchor: dict[str, Counter]) -> list[str]:
    """Compute the greedy order, assuming each anchor covers only the patients currently assigned to it."""
    uncovered = sum(counts_by_first_anchor.values(), Counter())
    order = []
    while uncovered:
        best = min(uncovered, key=lambda anchor: (-uncovered[anchor], anchor))
        order.append(best)
        del uncovered[best]
        uncovered -= counts_by_first_anchor.get(best, Counter())
    return order
