"""Tests for tables, the run ledger and scratch storage, including partial write failures."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from apexwatch import schemas, scratch
from apexwatch.operators import certificates, records
from apexwatch.operators.common import latest_by_key
from apexwatch.plans.context import Job
from apexwatch.plans.housekeeping import fold
from apexwatch.session import run_concurrently
from apexwatch.storage.folder import Folder
from apexwatch.storage.ledger import JobResult
from apexwatch.storage.summary import IncrementalAggregate
from apexwatch.storage.table import Table, build_partition_filter
from apexwatch.streaming.batches import format_batch_name
from tests.odd_feeds import certificate
from tests.support import (
    Crash,
    at,
    make_corpus_df,
    crash,
    make_df,
    history,
    may,
    get_physical_plan,
    record,
    settings,
    tuples,
)

TABLE_SCHEMA = "part STRING, key INT, version INT"


@pytest.fixture
def new_table(spark, tmp_path):
    return lambda partition_by=("part",), **layout: Table(
        Folder(spark, str(tmp_path)), TABLE_SCHEMA, partition_by, **layout
    )


def rows(*values):
    return make_df(TABLE_SCHEMA, values)


def list_parquet_files(table: Table) -> list[Path]:
    table_dir = Path(urlsplit(table.folder.path).path)
    return [
        file
        for piece in table.pieces()
        for file in (table_dir / piece.path).glob("*.parquet")
    ]


def test_replace_overwrites_only_target_partitions_and_preserves_reader_snapshot(
    new_table,
):
    table = new_table()
    table.replace(rows(("a", 1, 1), ("b", 1, 1), ("c", 1, 1)))
    snapshot_df = table.read()
    unchanged_pieces = table.pieces(build_partition_filter(part=["b"]))
    table.replace(
        table.read(build_partition_filter(part=["a"])).withColumn("version", F.lit(2)),
        build_partition_filter(part=["c"]),
    )
    assert tuples(table.read()) == [("a", 1, 2), ("b", 1, 1)]
    assert table.pieces(build_partition_filter(part=["b"])) == unchanged_pieces
    assert snapshot_df.count() == 3
    assert sorted(Path(path).name for path in table.retired_paths()) == [
        "000000000001.json",
        "part=a",
        "part=c",
    ]


def test_failed_write_leaves_table_unchanged(new_table):
    table = new_table()
    table.replace(rows(("a", 1, 1), ("b", 0, 1)))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(table.read().withColumn("version", F.expr("2 div key")))
    assert tuples(table.read()) == [("a", 1, 1), ("b", 0, 1)]


def test_concurrent_write_conflict_fails_later_commit(new_table, monkeypatch):
    def commit_competing_write(df):
        new_table().replace(rows(("a", 1, 1)))
        return df

    slow_writer = new_table()
    monkeypatch.setattr(slow_writer, "conformed", commit_competing_write)
    with pytest.raises(FileExistsError):
        slow_writer.replace(rows(("b", 1, 1)))
    assert tuples(new_table().read()) == [("a", 1, 1)]


def test_arbitrary_string_partition_values_round_trip(new_table):
    values = sorted(
        (part, 1, 1)
        for part in ("", "007", "a b", "a/b", "a=b", "100%", "*", "[x]", "gov.qm", "A")
    )
    assert tuples(new_table().replace(rows(*values))) == values


@pytest.mark.parametrize("partition_by", [(), ("part",)])
def test_incremental_aggregate_keeps_latest_version_before_and_after_compaction(
    new_table, partition_by
):
    aggregate = IncrementalAggregate(
        new_table(partition_by),
        lambda df: latest_by_key(df, ["part", "key"], ["version"]),
    )
    for version in (2, 5, 1, 5, 3):
        aggregate.add(rows(("a", 0, version), ("a", version, version)))
    rows_before = tuples(aggregate.read(), "key", "version")
    assert (
        fold(aggregate.partials, aggregate.reduce),
        len(aggregate.partials.pieces()),
    ) == (5, 1)
    assert (
        rows_before
        == tuples(aggregate.read(), "key", "version")
        == [(0, 5), (1, 1), (2, 2), (3, 3), (5, 5)]
    )


def test_single_row_load_writes_one_row_without_rewriting_existing_state(platform):
    state = platform.lake.dns_current
    state.add(
        records.to_latest_state_rows(
            history(record(f"d{i}.xa", "A", "10.0.0.1", 28) for i in range(500))
        )
    )
    files_before = set(list_parquet_files(state.partials))
    state.add(
        records.to_latest_state_rows(
            history([record("d7.xa", "A", "10.0.0.1", 29)] * 2)
        )
    )
    files_after = set(list_parquet_files(state.partials))
    assert (
        files_before < files_after
        and sum(
            pq.ParquetFile(file).metadata.num_rows
            for file in files_after - files_before
        )
        == 1
    )
    assert tuples(state.read().groupBy("last_seen").count()) == [
        (may(28), 499),
        (may(29), 1),
    ]


def test_replayed_batch_overwrites_its_own_rows_after_compaction(new_table):
    table = new_table()
    for batch_id in (8, 9, 10):
        table.append(rows(("a", batch_id, 1)), format_batch_name("a-stream", batch_id))
    table.append(rows(("a", 0, 1)), format_batch_name("other", 0))
    assert fold(table) == 2
    table.append(rows(("b", 10, 2)), format_batch_name("a-stream", 10))
    assert tuples(table.read(), "key", "version") == [(0, 1), (8, 1), (9, 1), (10, 2)]


def test_deduplication_scans_only_keys_in_batch_index_ranges(platform):
    def make_certificates_df(*indexes: int):
        return make_df(
            schemas.CT_CERTIFICATES_SCHEMA,
            [certificate(index, at(29), "a.xa") for index in indexes],
        )

    cert_log = platform.lake.certificates
    cert_log.store(
        certificates.extract_observations(
            make_certificates_df(5, 500_000, 900_001), platform.suffixes
        ),
        "first",
    )
    unseen_df = cert_log.unseen(make_certificates_df(5, 900_001, 900_002), "second")
    plan = get_physical_plan(unseen_df)
    assert (
        "LessThanOrEqual(cert_index,5)),And(GreaterThanOrEqual(cert_index,900001)"
        in plan
    )
    assert "ct_observations" not in plan
    assert tuples(unseen_df, "cert_index") == [(900_002,)]


def test_reload_and_expiry_apply_to_both_history_tables(platform):
    history_store = platform.lake.history
    days_by_source = {"xa": (-151, -150, 29), "xb": (29,), "xc": (29,)}
    history_store.backfill(
        history(
            record("a.xa", "A", "old", day, source=source)
            for source in days_by_source
            for day in days_by_source[source]
        )
    )
    history_store.reload(
        history([record("a.xa", "A", "new")] * 2), may(29), ["xa", "xb"]
    )
    assert [piece.observed_date for piece in history_store.expire(may(29))] == [
        may(-151)
    ]
    assert history_store.expire(may(29)) == []
    for table in (history_store.by_apex, history_store.by_response):
        assert tuples(table.read(), "source", "observed_date", "response") == [
            ("xa", may(-150), "old"),
            *[("xa", may(29), "new")] * 2,
            ("xc", may(29), "old"),
        ]


def test_by_response_table_writes_sorted_files_and_splits_skewed_key(platform):
    table = platform.lake.history.by_response
    responses = ["hot" if i % 2 else f"host{i}" for i in range(8000)]
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": False}):
        table.replace(
            history(
                record("a.xa", "NS", response) for response in responses
            ).repartition(8)
        )
    responses_per_file = sorted(
        pq.ParquetFile(file).read()["response"].to_pylist()
        for file in list_parquet_files(table)
    )
    assert [
        response for file_responses in responses_per_file for response in file_responses
    ] == sorted(responses)
    assert max(map(len, responses_per_file)) < 3000


def test_corpus_uses_latest_snapshot_regardless_of_publish_order(platform):
    corpus = platform.lake.corpus
    for fqdn, feed, day in [
        ("zoned.xa", "zone", 29),
        ("listed.xa", "list", 29),
        ("older.xa", "list", 20),
    ]:
        corpus.publish(
            make_corpus_df({"fqdn": fqdn, "feed": feed, "index_date": may(day)})
        )
    corpus.publish(
        make_corpus_df(
            *({"fqdn": f"oldest.{tld}", "index_date": may(1)} for tld in ("xa", "xb"))
        )
    )
    assert tuples(corpus.current(), "fqdn") == [("oldest.xb",), ("zoned.xa",)]
    assert tuples(corpus.current(["xa"], as_of=may(28)), "fqdn") == [("older.xa",)]
    assert [(piece.tld, piece.index_date) for piece in corpus.prune(2)] == [
        ("xa", may(1))
    ]
    assert corpus.prune(2) == []


def test_interrupted_archival_does_not_lose_or_duplicate_rows(platform, monkeypatch):
    cert_log = platform.lake.certificates

    def store_certificates(*entries):
        cert_log.store(
            certificates.extract_observations(
                make_df(schemas.CT_CERTIFICATES_SCHEMA, entries), platform.suffixes
            )
        )

    store_certificates(
        certificate(1, at(28), "a.xa", "a.xa"), certificate(2, at(29), "b.xa")
    )
    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(cert_log.hot, "drop", crash)
        cert_log.archive_before(may(29))
    store_certificates(certificate(3, at(28), "late.xa"))
    assert tuples(cert_log.read(), "cert_index", "tier") == [
        (1, "archive"),
        (1, "archive"),
        (2, "hot"),
        (3, "hot"),
    ]

    cert_log.archive_before(may(29))
    assert tuples(cert_log.read(), "cert_index", "tier") == [
        (1, "archive"),
        (1, "archive"),
        (2, "hot"),
        (3, "archive"),
    ]
    assert all(
        piece.path.endswith("year=2026/month=05/day=28")
        for piece in cert_log.archive.pieces()
    )


def test_ledger_records_attempts_and_skips_completed_day(platform):
    ledger = platform.lake.ledger

    def job_fn(run) -> JobResult:
        assert ledger.attempts("load", may(29))[-1].status == "running"
        return JobResult(7)

    successful_job = Job("load", job_fn)
    failing_job = Job("load", lambda run: crash())
    with pytest.raises(Crash):
        failing_job(platform, may(29))
    assert ledger.unfinished_days("load") == [may(29)]
    assert successful_job(platform, may(29)) == failing_job(platform, may(29))
    successful_job(platform, may(29), force=True)
    assert [
        (entry.attempt, entry.status, entry.output_rows, entry.error)
        for entry in ledger.attempts("load")
    ] == [
        (1, "failed", None, "Crash: stopped by the test"),
        (2, "ok", 7, None),
        (3, "ok", 7, None),
    ]
    assert ledger.unfinished_days("load") == []


def test_materialize_writes_to_session_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(scratch.CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    materialized_df = scratch.materialize(rows(("a", 1, 1)))
    assert all(
        urlsplit(checkpoint_dir).path in file for file in materialized_df.inputFiles()
    )
    assert tuples(materialized_df) == [("a", 1, 1)]


def test_release_accepts_only_materialized_dataframes():
    materialized_df = scratch.materialize(rows(("a", 1, 1)))
    scratch_dir = Path(urlsplit(materialized_df.inputFiles()[0]).path).parent
    with pytest.raises(KeyError):
        scratch.release(materialized_df.sparkSession.read.parquet(str(scratch_dir)))
    assert scratch_dir.exists()
    scratch.release(materialized_df)
    assert not scratch_dir.exists()


def test_job_releases_only_its_own_scratch_files_across_threads(platform):
    def create_scratch_file() -> Path:
        return Path(
            urlsplit(scratch.materialize(rows(("a", 1, 1))).inputFiles()[0]).path
        )

    def job_fn(run) -> JobResult:
        files.extend(
            [
                create_scratch_file(),
                *run_concurrently(platform.spark, create_scratch_file),
            ]
        )
        return JobResult(0)

    files = [create_scratch_file()]
    Job("load", job_fn)(platform, may(29))
    assert [file.exists() for file in files] == [True, False, False]


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
