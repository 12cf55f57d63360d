"""Tests for the off-heap memory usage of corpus operators. All texts are synthetic."""

import os
import random
import re
from pathlib import Path

import pyarrow as pa
import pytest

from phenoloom.llm.batches import CHUNK_BYTES, map_texts, cache_per_worker
from phenoloom.llm.decontamination import find_contamination
from phenoloom.llm.jobs import packed_pieces
from phenoloom.sources.tables import create_local_dataframe
from tests.llm.support import DOCS_SCHEMA, count_row_occurrences, generate_text

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def with_lengths(docs):
    return map_texts(
        docs, lambda texts: [[len(text) for text in texts.to_pylist()]], "length long"
    )


def with_contamination(docs):
    return find_contamination(
        docs,
        create_local_dataframe(
            docs.sparkSession, [("a", "b c")], "item_id string, text string"
        ),
    )


@pytest.mark.parametrize("operator", [with_lengths, with_contamination, packed_pieces])
def test_arrow_batch_size_is_bounded_for_long_texts(spark, monkeypatch, operator):
    docs = (
        spark.newSession()
        .range(400, numPartitions=1)
        .selectExpr("id AS doc_id", "repeat('words ', 5000) AS text")
    )
    map_in_arrow = type(docs).mapInArrow

    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [len(batch)], "bytes": [batch.nbytes]})

    batch_sizes = []

    def spy_map_in_arrow(df, *args):
        batch_sizes.extend(
            map_in_arrow(df, measure_batches, "rows long, bytes long").collect()
        )
        return map_in_arrow(df, *args)

    monkeypatch.setattr(type(docs), "mapInArrow", spy_map_in_arrow)
    operator(docs)
    assert sum(batch.rows for batch in batch_sizes) == 400
    assert max(batch.bytes for batch in batch_sizes) < 1.1 * CHUNK_BYTES


def test_text_exceeding_batch_limit_is_not_split(spark):
    texts = ["short", "x" * 3 * CHUNK_BYTES, None, generate_text(random.Random(0), 100)]
    docs = create_local_dataframe(
        spark.newSession(), enumerate(texts), DOCS_SCHEMA
    ).coalesce(1)
    assert count_row_occurrences(with_lengths(docs), "doc_id", "length") == {
        (doc_id, len(text or "")): 1 for doc_id, text in enumerate(texts)
    }


def test_session_batch_limit_is_not_overridden(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONF, "8m")
    assert (
        with_lengths(create_local_dataframe(session, [(1, "one")], DOCS_SCHEMA)).count()
        == 1
    )
    assert session.conf.get(BATCH_BYTES_CONF) == "8m"


def test_worker_releases_memory_after_task(spark, table):
    get_retained_blocks = cache_per_worker(spark, list)

    def get_rss_bytes(pid):
        return (
            int(
                re.search(r"RssAnon:\s+(\d+)", Path(f"/proc/{pid}/status").read_text())[
                    1
                ]
            )
            << 10
        )

    def allocate_memory(texts):
        rss_before = get_rss_bytes("self")
        block = os.urandom(32 << 10)
        # Retain the last allocated block so that memory cannot be released just by trimming the top of the heap.
        get_retained_blocks().append([bytearray(block) for _ in range(8192)][-1])
        return [[os.getpid()], [rss_before]]

    (worker,) = map_texts(
        table(DOCS_SCHEMA, [(1, "one")]), allocate_memory, "process long, before long"
    ).collect()
    assert get_rss_bytes(worker.process) - worker.before < 64 << 20
