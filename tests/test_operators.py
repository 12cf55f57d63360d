"""Test the distributed algorithms against brute-force results on random data skewed by patient and by term."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, combinations, pairwise, product

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from phenoloom.operators import (
    associations,
    cooccurrence,
    joins,
    metrics,
    redundancy,
    scoring,
    timeline,
)
from phenoloom.operators.anchor_cover import greedy_cover
from phenoloom.operators.components import connected_components
from phenoloom.operators.ordering import number_rows, add_running_totals
from phenoloom.plans import cohorts_sql, scoring_sql
from phenoloom.plans.cohorts import approx_cohort_counts
from phenoloom.plans.inputs import Inputs
from phenoloom.plans.scoring import approx_auc_scores
from tests.support import to_sorted_rows, run_sql

TERMS_SCHEMA = "patient_id string, feature string"


def generate_patients_by_term(
    seed: int, terms: int = 30, patients: int = 60
) -> dict[str, set[str]]:
    """Map terms to random patients. Many terms nearly duplicate the previous one; a few patients have most terms."""
    rng = random.Random(seed)
    patient_ids = [f"p{i}" for i in range(patients)]
    patients_by_term = {"hot term": set(patient_ids)}
    term_patients = set()
    for i in range(terms):
        sampled_patients = set(rng.sample(patient_ids, rng.randint(1, 20)))
        term_patients = (
            term_patients ^ set(rng.sample(patient_ids, 2))
            if rng.random() < 0.6
            else sampled_patients
        )
        wide_patients = {
            f"wide{rank}" for rank in range(7) if rng.random() < 1 - rank / 10
        }
        patients_by_term[f"t{i}"] = term_patients | wide_patients
    return patients_by_term


def to_patient_term_pairs(
    patients_by_term: dict[str, set[str]],
) -> list[tuple[str, str]]:
    return sorted(
        (patient, term)
        for term in patients_by_term
        for patient in patients_by_term[term]
    )


def find_component_roots(edges: list[tuple]) -> dict:
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


class TestJoins:
    @pytest.fixture
    def skewed(self, spark):
        return spark.range(60_000).selectExpr(
            "IF(id % 3 = 0, 'hot', string(id)) AS key", "0 AS copy"
        )

    @pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
    @pytest.mark.usefixtures("nothing_is_small")
    def test_salted_join_matches_plain_join(self, table, skewed, how):
        lookup_df = table(
            "key string, tag int",
            [("hot", 1), ("hot", 2), ("1", 3), ("absent", 4), (None, 5)],
        )
        assert to_sorted_rows(
            joins.lookup_join(skewed, lookup_df, "key", how)
        ) == to_sorted_rows(skewed.join(lookup_df, "key", how))

    @pytest.mark.usefixtures("nothing_is_small")
    def test_salting_spreads_duplicate_hot_key_rows_across_partitions(self, spark):
        session = spark.newSession()
        session.conf.set("spark.sql.adaptive.enabled", "false")
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        df = session.range(0, 60_000, numPartitions=32).selectExpr(
            "IF(id % 3 = 0, -1, id) AS key"
        )
        joined_df = joins.lookup_join(df, session.range(-1, 60_000).toDF("key"), "key")
        assert (
            max(
                size
                for _, size in joined_df.groupBy(F.spark_partition_id())
                .count()
                .collect()
            )
            < 15_000
        )

    def test_only_small_dataframes_are_broadcastable(self, spark):
        assert joins.is_broadcastable(spark.range(1000))
        assert not joins.is_broadcastable(spark.range(10**9))


class TestOrdering:
    def test_rows_are_numbered_across_partitions(self, spark):
        session = spark.newSession()
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        numbered_df, count = number_rows(
            session.range(500).selectExpr("string(id) AS name"), "name", "idx"
        )
        assert len(numbered_df.inputFiles()) > 1
        assert count == 500
        assert to_sorted_rows(numbered_df) == [
            (name, idx) for idx, name in enumerate(sorted(map(str, range(500))))
        ]

    def test_running_totals_carry_across_buckets(self, table):
        df = table("side string, n int", product("ab", range(50)))
        totals_df = add_running_totals(
            df, ["side"], F.floor(F.col("n") / 7), ["n"], {"sum": F.col("n")}
        )
        expected = [
            (side, n, total, 1225)
            for side in "ab"
            for n, total in enumerate(accumulate(range(50)))
        ]
        assert to_sorted_rows(totals_df) == expected


class TestAssociations:
    @pytest.mark.parametrize("wide_record", [3, 12])
    def test_code_drug_counts_are_exact_when_wide_records_are_set_aside(
        self, table, wide_record
    ):
        codes = generate_patients_by_term(1)
        drugs = generate_patients_by_term(2)
        rows = [(*pair, True) for pair in to_patient_term_pairs(codes)] + [
            (*pair, False) for pair in to_patient_term_pairs(drugs)
        ]
        result_df = associations.find_code_drug_pairs(
            table(f"{TERMS_SCHEMA}, is_code boolean", rows * 2), 5, wide_record
        )
        pair_counts = [
            (code, drug, len(codes[code] & drugs[drug]))
            for code, drug in product(codes, drugs)
        ]
        assert to_sorted_rows(result_df.select("code", "drug", "shared")) == sorted(
            row for row in pair_counts if row[2] >= 5
        )

    @pytest.mark.parametrize(("seed", "wide_record"), [(3, 2), (4, 10)])
    def test_correlated_groups_match_brute_force(self, table, seed, wide_record):
        patients_by_term = generate_patients_by_term(seed)
        patients_by_term |= {
            f"{prefix} {term}": patients_by_term[term]
            for term in sorted(patients_by_term)[::4]
            for prefix in ("a", "z")
        }
        patients_by_term |= dict.fromkeys(["rare", "rare copy"], {"p1", "p2"})
        frequent_terms = [
            term for term in patients_by_term if len(patients_by_term[term]) >= 5
        ]
        edges = [
            (a, b)
            for a, b in combinations(frequent_terms, 2)
            if Fraction(
                len(patients_by_term[a] & patients_by_term[b]),
                len(patients_by_term[a] | patients_by_term[b]),
            )
            >= Fraction(3, 5)
        ]
        roots = find_component_roots(edges)
        sizes = Counter(roots.values())
        degrees = Counter(term for edge in edges for term in edge)
        result_df = redundancy.find_correlated_groups(
            table(TERMS_SCHEMA, to_patient_term_pairs(patients_by_term)),
            wide_record=wide_record,
        )
        assert len(sizes) > 1
        assert to_sorted_rows(result_df) == sorted(
            (term, root, sizes[root], degrees[term]) for term, root in roots.items()
        )

    @pytest.mark.usefixtures("nothing_is_small")
    def test_code_drug_counts_are_exact_with_chunked_patient_lookups(
        self, table, monkeypatch
    ):
        monkeypatch.setattr("phenoloom.operators.cooccurrence.HOLDERS_PER_PART", 2)
        self.test_code_drug_counts_are_exact_when_wide_records_are_set_aside(
            table, wide_record=3
        )

    @pytest.fixture
    def pairs_per_task(self, monkeypatch):
        """Record the number of term pairs each task generates, and assert that Spark does not reshuffle the tiles."""
        pair_counts = []
        original_func = cooccurrence._meetings

        def record_pair_counts(*args):
            pairs_df = original_func(*args)
            assert (
                "ENSURE_REQUIREMENTS"
                not in pairs_df._jdf.queryExecution().executedPlan().toString()
            )
            pair_counts.extend(
                row["count"]
                for row in pairs_df.groupBy(F.spark_partition_id()).count().collect()
            )
            return pairs_df

        monkeypatch.setattr(cooccurrence, "_meetings", record_pair_counts)
        return pair_counts

    def test_pairing_an_unprunable_wide_record_is_balanced_across_tasks(
        self, spark, pairs_per_task
    ):
        events_df = spark.range(400).selectExpr(
            "'hot' AS patient_id", "string(id) AS feature", "id < 200 AS is_code"
        )
        assert (
            associations.find_code_drug_pairs(
                events_df, min_shared=1, wide_record=20
            ).count()
            == 200 * 200
        )
        assert len(pairs_per_task) == 8 and max(pairs_per_task) < 1.5 * 200 * 200 / 8

    def test_similar_terms_are_paired_only_in_their_narrowest_records(
        self, table, pairs_per_task
    ):
        rng = random.Random(0)
        records = [rng.sample(range(100), 2 + i % 40) for i in range(400)]
        rows = [
            (f"p{i}", f"t{term}") for i, record in enumerate(records) for term in record
        ]
        rows += [(patient, "twin") for patient, term in rows if term == "t0"][5:]
        groups_df = redundancy.find_correlated_groups(table(TERMS_SCHEMA, rows))
        assert to_sorted_rows(groups_df) == [("t0", "t0", 2, 1), ("twin", "t0", 2, 1)]
        assert (
            sum(pairs_per_task)
            < sum(len(record) * (len(record) - 1) / 2 for record in records) / 3
        )

    def test_large_group_of_identical_terms_skips_pairwise_comparison(self, spark):
        terms_df = spark.range(500_000).selectExpr(
            "string(id % 5) AS patient_id", "string(id div 5) AS feature"
        )
        groups_df = (
            redundancy.find_correlated_groups(terms_df)
            .groupBy("representative", "group_size", "links")
            .count()
        )
        assert to_sorted_rows(groups_df) == [("0", 100_000, 99_999, 100_000)]

    def test_connected_components_ignores_self_loops_and_null_endpoints(self, table):
        edges_df = table("a int, b int", [(1, 1), (2, 1), (3, 3), (4, None)])
        assert dict(connected_components(edges_df).collect()) == {1: 1, 2: 1}

    def test_connected_components_on_chain_star_and_cycle(self, table):
        chain = random.Random(5).sample(range(100), 100)
        edges = [
            *pairwise(chain),
            *((199, leaf) for leaf in range(100, 199)),
            (200, 201),
            (201, 202),
            (202, 200),
        ]
        assert dict(
            connected_components(table("a int, b int", edges)).collect()
        ) == find_component_roots(edges)

    def test_finds_frequent_itemsets_of_all_sizes(self, table):
        patients_by_term = generate_patients_by_term(6, terms=11)
        num_patients = len(set().union(*patients_by_term.values()))
        expected = [
            (list(terms), size, support_count)
            for size in range(2, len(patients_by_term) + 1)
            for terms in combinations(sorted(patients_by_term), size)
            if (
                support_count := len(
                    set.intersection(*(patients_by_term[term] for term in terms))
                )
            )
            * 8
            >= num_patients
        ]
        result_df = associations.find_frequent_itemsets(
            table(TERMS_SCHEMA, to_patient_term_pairs(patients_by_term)), one_in=8
        )
        assert max(size for _, size, _ in expected) > 3
        assert to_sorted_rows(result_df.drop("support")) == sorted(expected)

    def test_identical_terms_are_exact_despite_hash_collisions(self, table):
        patients_by_term = {
            "a": "12",
            "b": "13",
            "c": "12",
            "d": "13",
            "e": "23",
            "f": "13",
            "g": "1",
            "h": "123",
        }
        result_df = redundancy.find_identical_terms(
            table(TERMS_SCHEMA, to_patient_term_pairs(patients_by_term)),
            patient_hash=lambda _: F.lit(0),
        )
        assert to_sorted_rows(result_df) == sorted(
            (term, group[0], len(group), 2) for group in ("ac", "bdf") for term in group
        )


def test_anchor_cover_matches_greedy_set_cover(table):
    anchor_lists = {
        f"list{seed}": generate_patients_by_term(seed, terms=25, patients=150)
        for seed in range(4)
    }
    expected, pairs, anchor_rows = [], [], []
    for name, patients_by_term in anchor_lists.items():
        patients_by_term = {
            f"{name} {term}": term_patients
            for term, term_patients in patients_by_term.items()
            if term != "hot term"
        }
        pairs += to_patient_term_pairs(patients_by_term)
        anchor_rows += [(name, anchor) for anchor in patients_by_term]
        covered, step = set(), 0
        while gain := len(
            patients_by_term[
                best := max(
                    sorted(patients_by_term),
                    key=lambda a: len(patients_by_term[a] - covered),
                )
            ]
            - covered
        ):
            covered, step = covered | patients_by_term[best], step + 1
            expected.append((name, step, best, gain, len(covered)))
    result_df = greedy_cover(
        table(TERMS_SCHEMA, pairs),
        table("phenotype string, anchor string", anchor_rows),
    )
    assert to_sorted_rows(result_df) == expected


def test_scores_are_correct_when_models_require_multiple_passes(table):
    rng = random.Random(7)
    patients_by_term = generate_patients_by_term(7, terms=8, patients=20)
    names = [f"m{i}" for i in range(scoring.MODELS_PER_PASS + 3)]
    weights = {
        name: {
            term: rng.randint(-9, 9) / 4
            for term in rng.sample(sorted(patients_by_term), 4)
        }
        for name in names
    }
    anchor_by_model = {name: rng.choice(sorted(patients_by_term)) for name in names}
    terms_by_patient = defaultdict(set)
    for patient, term in to_patient_term_pairs(patients_by_term):
        terms_by_patient[patient].add(term)

    models = scoring.load_imported_models(
        table(
            "phenotype string, feature string, weight double",
            [(n, *w) for n in names for w in weights[n].items()],
        ),
        table("phenotype string, anchor string", anchor_by_model.items()),
    )
    scores_df = scoring.score(
        table(TERMS_SCHEMA, to_patient_term_pairs(patients_by_term)).withColumn(
            "value", F.lit(2.0)
        ),
        models,
    )
    assert to_sorted_rows(scores_df.drop("model")) == sorted(
        (
            patient,
            name,
            sum(
                2 * weights[name].get(term, 0)
                for term in terms - {anchor_by_model[name]}
            ),
            anchor_by_model[name] in terms,
            terms != {anchor_by_model[name]},
        )
        for (patient, terms), name in product(terms_by_patient.items(), names)
    )


def test_pruning_unknown_features_preserves_scores(spark, data_dirs):
    inputs = Inputs(spark, data_dirs["awkward"])
    pruned_df, full_df = (
        scoring.score(df, inputs.saved_models)
        for df in (inputs.scored_features, inputs.features)
    )
    assert inputs.scored_features.count() < inputs.features.count()
    assert to_sorted_rows(pruned_df) == to_sorted_rows(full_df)


class TestMetrics:
    @pytest.fixture
    def scores(self, spark):
        """Build overlapping classes for two phenotypes: widely spread margins, and mostly tied ones in a tiny range."""
        return spark.range(20_000).selectExpr(
            "IF(id % 2 = 0, 'wide', 'tied') AS phenotype",
            "int(id % 10 < 2) AS label",
            "round(IF(id % 2 = 0, 3, 1e-6) * (hash(id) / 2e9 + int(id % 10 < 2) / 2), 6) AS margin",
        )

    def test_roc_auc_matches_mllib(self, scores):
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="margin", numBins=0)
        for row in metrics.compute_roc_auc(scores).collect():
            assert row.auc == pytest.approx(
                evaluator.evaluate(scores.filter(scores.phenotype == row.phenotype))
            )

    def test_summary_auc_is_within_error_bound_across_distributions(self, scores):
        exact_df = metrics.compute_roc_auc(scores)
        estimated_df = metrics.estimate_auc_from_summary(
            metrics.summarize_scores(scores)
        )
        assert to_sorted_rows(estimated_df) == [
            (*row[:3], pytest.approx(row[3], abs=0.002))
            for row in to_sorted_rows(exact_df)
        ]

    def test_hard_auc_is_the_mean_of_sensitivity_and_specificity(self, table):
        outcomes = [
            (1, 1.0),
            (1, 0.0),
            (1, -1.0),
            (0, -1.0),
            (0, -1.0),
            (0, 0.0),
            (0, 2.0),
        ]
        rows = [("both", *outcome) for outcome in outcomes] + [("one class", 1, 1.0)]
        assert to_sorted_rows(
            metrics.compute_hard_auc(
                table("phenotype string, label int, margin double", rows)
            )
        ) == [
            ("both", 1, 1, 3, 2, pytest.approx((1 / 3 + 3 / 4) / 2)),
            ("one class", 1, 0, 0, 0, None),
        ]


class TestEstimates:
    @pytest.mark.parametrize("dataset", ["awkward", "medium"])
    def test_approx_auc_is_within_tolerance(self, spark, data_dirs, dataset):
        exact = to_sorted_rows(run_sql(data_dirs[dataset], scoring_sql.SCORE_AUC))
        estimated = to_sorted_rows(approx_auc_scores(spark, data_dirs[dataset]))
        assert estimated == [
            (*row[:3], pytest.approx(row[3], abs=0.002)) for row in exact
        ]

    @pytest.mark.parametrize("dataset", ["awkward", "medium"])
    def test_approx_cohort_counts_are_within_tolerance(self, spark, data_dirs, dataset):
        exact = to_sorted_rows(
            run_sql(data_dirs[dataset], cohorts_sql.YEARLY_COHORT_COUNTS)
        )
        estimated = to_sorted_rows(approx_cohort_counts(spark, data_dirs[dataset]))
        assert estimated == [
            (*row[:2], pytest.approx(row[2], rel=0.03)) for row in exact
        ]

    def test_sketches_stay_compact_and_accurate_for_a_large_cohort(self, spark, table):
        events_df = spark.range(400_000).selectExpr(
            "string(id % 300000) AS patient_id",
            "'x' AS feature",
            "make_date(2021 + id div 200000, 1, 1) AS charttime",
        )
        sketches_df = timeline.build_yearly_sketches(
            events_df, table("phenotype string, anchor string", [("a", "x")])
        )
        assert all(len(row.sketch) < 20_000 for row in sketches_df.collect())
        estimates = dict(
            timeline.estimate_counts_from_sketches(sketches_df)
            .drop("phenotype")
            .collect()
        )
        assert estimates == pytest.approx(
            {"2021": 200_000, "2022": 200_000, "all": 300_000}, rel=0.03
        )
