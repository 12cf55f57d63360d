"""Streams that stop half way, and streams that run while files arrive."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from phenoloom.plans import streams, streams_sql
from phenoloom.plans.inputs import Inputs
from phenoloom.sources.versions import KeyedTable
from phenoloom.streaming.cohorts import WeeklyAnchorCounts
from phenoloom.streaming.inbox import Inbox
from phenoloom.streaming.scores import FlaggedPatients
from tests.awkward_data import EARLY
from tests.stated_jobs import REFERENCE_SQL_BY_JOB
from tests.support import make_arrow_table, assert_same_rows, to_sorted_rows, run_sql

STREAMING_JOBS = [
    job for job in REFERENCE_SQL_BY_JOB if job.__module__ == streams.__name__
]


@pytest.mark.parametrize("job", STREAMING_JOBS, ids=lambda job: job.__name__)
def test_a_batch_that_was_written_but_not_committed_counts_once(
    spark, data_dirs, tmp_path, monkeypatch, job
):
    upsert = KeyedTable.upsert

    def upsert_and_stop(table, rows, version):
        if upsert(table, rows, version) == 1:
            raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "upsert", upsert_and_stop)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            job(spark, data_dirs["awkward"], str(tmp_path))

    resumed = job(spark, data_dirs["awkward"], str(tmp_path))
    assert_same_rows(resumed, run_sql(data_dirs["awkward"], REFERENCE_SQL_BY_JOB[job]))


def test_late_and_undated_hits_are_set_aside_whatever_the_batches(
    spark, data_dirs, tmp_path
):
    job = WeeklyAnchorCounts(
        spark, str(tmp_path), Inputs(spark, data_dirs["awkward"]).dictionary
    )
    counts = job.backfill(data_dirs["awkward"], deliveries=1)
    assert_same_rows(
        counts, run_sql(data_dirs["awkward"], streams_sql.WEEKLY_ANCHOR_COUNTS)
    )
    assert to_sorted_rows(
        job.set_aside()
        .filter("phenotype = 'Marsh lung'")
        .select("patient_id", "feature")
    ) == [
        ("born late", ""),
        ("never admitted", "486"),
        ("p1", "486"),
        ("p3", "486"),
    ]


def test_a_patient_enters_and_leaves_the_flagged_list_while_the_stream_runs(
    spark, data_dirs, tmp_path
):
    inputs = Inputs(spark, data_dirs["awkward"])
    job = FlaggedPatients(
        spark, str(tmp_path / "job"), inputs.saved_models, inputs.people
    )
    query = job.start(Inbox(spark, str(tmp_path / "inbox")))
    try:
        flagged = []
        for number, drug in enumerate(["Aspirin", "ASPIRIN", "Antidote"]):
            pq.write_table(
                make_arrow_table("prescriptions", [("new", drug, None, None, EARLY)]),
                tmp_path / "next",
            )
            (tmp_path / "next").rename(
                tmp_path / "inbox" / "prescriptions" / f"{number}.parquet"
            )
            query.processAllAvailable()
            flagged.append(to_sorted_rows(job.result()))
    finally:
        query.stop()
    assert flagged == [[("Marsh lung", "new", 0.3)], [("Marsh lung", "new", 0.3)], []]
    written = spark.read.parquet(f"{tmp_path}/job/flagged/*").select(
        "version", "phenotype", "deleted"
    )
    assert to_sorted_rows(written) == [
        (0, "Marsh lung", False),
        (1, "Marsh lung", False),
        (2, "Marsh lung", True),
    ]


def test_a_backlog_comes_in_bounded_batches_and_state_is_kept_on_disk(
    spark, data_dirs, tmp_path
):
    (tmp_path / "inbox" / "prescriptions").mkdir(parents=True)
    for number in range(2):
        rows = make_arrow_table(
            "prescriptions",
            [(f"never flagged {number}", "Antidote", None, None, EARLY)],
        )
        pq.write_table(rows, tmp_path / "inbox" / "prescriptions" / f"{number}.parquet")
    inputs = Inputs(spark, data_dirs["awkward"])
    job = FlaggedPatients(
        spark, str(tmp_path / "job"), inputs.saved_models, inputs.people
    )
    query = job.start(
        Inbox(spark, str(tmp_path / "inbox"), batch_bytes=1),
        partitions=2,
        availableNow=True,
    )
    query.awaitTermination()

    assert [progress.numInputRows for progress in query.recentProgress] == [1, 1]
    assert any(
        name.startswith("rocksdb")
        for name in query.lastProgress.stateOperators[0].customMetrics
    )
    assert spark.read.parquet(f"{tmp_path}/job/flagged/*").isEmpty()
