"""Exact patient co-occurrence counts for term pairs that meet a support threshold.

Pair generation is quadratic in a patient record's width (its number of terms), so prefix filtering
(Bayardo, Ma and Srikant, WWW 2007) excludes the widest records from the self-join. If a term's pairs need
``n`` shared patients, its ``n - 1`` widest records can be deferred: every qualifying pair still co-occurs in
at least one remaining record. Deferred records are then checked only for pairs that can still qualify. A wide
record that cannot be deferred is split into tiles, which bounds the work per join key.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phenoloom.operators.joins import lookup_join, get_shuffle_partitions
from phenoloom.sources.scratch import materialize

WIDE_RECORD_THRESHOLD = 512
HOLDERS_PER_PART = 256


class PairRule(NamedTuple):
    """Criteria that a pair of terms must meet.

    ``least_shared`` is an expression over a term's ``patients`` giving the minimum shared patient count of any
    of its qualifying pairs. ``comparable`` and ``needed`` are expressions over the ``(id, patients, side)`` structs
    ``a`` and ``b``: ``comparable`` accepts a pair in one order only, and ``needed`` is its required shared count.

    If ``least_shared`` is ``proportional`` to the patient count, a term can defer that fraction of its records, so
    records of any width are deferred. Otherwise it can defer only a few, which pays off only for wide records.
    """

    min_patients: int
    least_shared: Column
    comparable: Column
    needed: Column
    proportional: bool = False


def find_frequent_pairs(
    terms: DataFrame, rule: PairRule, wide_record: int = WIDE_RECORD_THRESHOLD
) -> DataFrame:
    """Return qualifying pairs as structs ``a`` and ``b`` (with ``feature`` and ``patients``) and a ``shared`` count.

    ``terms`` must be a materialized table of distinct ``(patient_id, feature, side)`` rows. The boolean ``side``
    is part of a term's key, and lets a rule pair one type of term with another.
    """
    term_stats = materialize(
        terms.groupBy("feature", "side")
        .agg(F.count("*").alias("patients"))
        .filter(F.col("patients") >= rule.min_patients)
        .withColumn("id", F.monotonically_increasing_id())
    )
    patient_terms = lookup_join(terms, term_stats, ["feature", "side"]).drop("feature")
    widths = patient_terms.groupBy("patient_id").agg(F.count("*").alias("width"))
    deferrable_patients = materialize(
        widths if rule.proportional else widths.filter(F.col("width") > wide_record)
    )
    deferrable_terms = materialize(
        lookup_join(patient_terms, deferrable_patients, "patient_id")
    )
    term_stats = materialize(
        term_stats.join(
            _compute_deferral_cutoffs(deferrable_terms, rule), "id", "left"
        ).fillna(0, subset="spared")
    )
    flagged = lookup_join(
        deferrable_terms, term_stats.select("id", "spared", "narrowest"), "id"
    ).withColumn("set_aside", F.expr("ifnull(width >= narrowest, false)"))

    num_tiles = F.ceil(F.col("width") / wide_record).cast("int")
    terms_to_pair = flagged.filter("NOT set_aside").select(
        *patient_terms.columns, num_tiles.alias("tiles")
    )
    if not rule.proportional:
        narrow_records = lookup_join(
            patient_terms, deferrable_patients, "patient_id", "left_anti"
        )
        terms_to_pair = terms_to_pair.unionByName(
            narrow_records.withColumn("tiles", F.lit(1))
        )
    partial_counts = (
        _meetings(terms_to_pair, rule)
        .groupBy("id_a", "id_b")
        .agg(F.count("*").alias("met"))
    )
    return _add_deferred_counts(
        partial_counts, term_stats, flagged.filter("set_aside"), deferrable_terms, rule
    )


def _compute_deferral_cutoffs(deferrable_terms: DataFrame, rule: PairRule) -> DataFrame:
    """Compute each term's number of deferred records (``spared``) and their minimum width (``narrowest``).

    The widest records are deferred first. Records of equal width are either all deferred or all kept.
    """
    widest_first = Window.partitionBy("id").orderBy(F.desc("width"))
    return (
        deferrable_terms.groupBy("id", "patients", "width")
        .count()
        .withColumn("as_wide", F.sum("count").over(widest_first))
        .filter(F.col("as_wide") < rule.least_shared)
        .groupBy("id")
        .agg(F.max("as_wide").alias("spared"), F.min("width").alias("narrowest"))
    )


def _meetings(holdings: DataFrame, rule: PairRule) -> DataFrame:
    """Self-join patient-term rows, emitting each comparable ``(id_a, id_b)`` once per patient with both terms."""
    assigned_tile = F.pmod(F.hash("id"), F.col("tiles"))
    all_tiles = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    num_partitions = get_shuffle_partitions(holdings)
    join_keys = ["task", "patient_id", "tile"]

    def prepare_join_side(alias: str, tile_a: Column, tile_b: Column) -> DataFrame:
        term = F.struct("id", "patients", "side").alias(alias)
        tiled = holdings.select(
            "patient_id", "tiles", tile_a.alias("tile_a"), tile_b.alias("tile_b"), term
        )
        keyed = tiled.selectExpr(
            "patient_id", "bigint(tile_a) * tiles + tile_b AS tile", alias
        )
        # Assign a record's tiles to partitions round-robin. The join has high fan-out, so they must not be coalesced.
        partition_id = F.pmod(
            F.hash("patient_id") + F.col("tile"), F.lit(num_partitions)
        ).cast("int")
        return keyed.withColumn("task", partition_id).repartitionById(
            num_partitions, "task"
        )

    return (
        prepare_join_side("a", assigned_tile, all_tiles)
        .join(prepare_join_side("b", all_tiles, assigned_tile).hint("merge"), join_keys)
        .filter(rule.comparable)
        .selectExpr("a.id AS id_a", "b.id AS id_b")
    )


def _add_deferred_counts(
    partial_counts: DataFrame,
    term_stats: DataFrame,
    deferred: DataFrame,
    deferrable_terms: DataFrame,
    rule: PairRule,
) -> DataFrame:
    """Add co-occurrences from deferred records to the candidate pairs, and keep those that meet the threshold.

    In each pair, the term with the lower width cutoff (``lead``) deferred every shared record that the
    self-join missed. It is therefore enough to look up the other term in the lead term's deferred records.
    """
    term_structs = term_stats.select("id", F.struct("*"))
    a_is_lead = "b.narrowest IS NULL OR a.narrowest <= b.narrowest"
    pairs = partial_counts = materialize(partial_counts)
    for alias in ("a", "b"):
        pairs = lookup_join(
            pairs,
            term_structs.toDF(f"id_{alias}", alias),
            f"id_{alias}",
            keys_like=partial_counts,
        )
    candidates = materialize(
        pairs.filter(
            F.expr(f"met + IF({a_is_lead}, a.spared, b.spared)") >= rule.needed
        ).selectExpr(
            "*",
            f"IF({a_is_lead}, id_a, id_b) AS lead",
            f"IF({a_is_lead}, id_b, id_a) AS other",
        )
    )
    # A term may have many patients and many pairs. Salt the join on the lead term to bound the patients per key.
    num_buckets = F.expr(
        f"greatest(1, ceil(IF({a_is_lead}, a.spared, b.spared) / {HOLDERS_PER_PART}))"
    )
    salt = F.pmod(F.xxhash64("patient_id"), F.ceil(F.col("spared") / HOLDERS_PER_PART))
    salted_patients = deferred.select(
        F.col("id").alias("lead"), salt.alias("part"), "patient_id"
    )
    salted_pairs = candidates.withColumn(
        "part", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    pair_patients = lookup_join(
        salted_pairs.drop("a", "b", "met"),
        materialize(salted_patients),
        ["lead", "part"],
    )
    matches = lookup_join(
        pair_patients,
        deferrable_terms.selectExpr("id AS other", "patient_id"),
        ["other", "patient_id"],
        "left_semi",
    )
    return (
        candidates.join(
            matches.groupBy("id_a", "id_b").count(), ["id_a", "id_b"], "left"
        )
        .withColumn("shared", F.col("met") + F.zeroifnull("count"))
        .filter(F.col("shared") >= rule.needed)
        .select("a", "b", "shared")
    )
