"""Test restartable tables, scratch storage and partitioned JDBC reads."""

from datetime import date
from pathlib import Path
from random import Random
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from opsflow.sources import files
from opsflow.sources.commits import AppendTable, CommitLog
from opsflow.sources.jdbc import build_day_predicates, read_claims_of_day
from opsflow.sources.keyed import KeyedTable, partition_by_day, partition_by_hash
from opsflow.sources.scratch import materialized, get_shared_dir
from tests.building import ago, at
from tests.comparing import collect_rows
from tests.stopping import stopped_before_commit


def test_append_is_idempotent_and_visible_only_after_commit(spark, table, tmp_path):
    log = AppendTable(spark, f"{tmp_path}/log", "n int")
    assert collect_rows(log.read()) == []
    log.append(table("n int", [(1,)]), "run 1/a+b")
    assert collect_rows(log.append(table("n int", [(9,)]), "run 1/a+b")) == [(1,)]
    with stopped_before_commit("log"):
        log.append(table("n int", [(2,)]), "run 2")
    assert collect_rows(log.read()) == [(1,)]
    log.append(table("n int", [(2,)]), "run 2")
    log.append_missing(table("n int", [(2,), (3,)]), "n")
    assert sorted(collect_rows(log.read())) == [(1,), (2,), (3,)]


def test_keyed_table_matches_dict_semantics_and_compacts_partitions(
    spark, table, tmp_path
):
    keyed = KeyedTable(
        spark,
        str(tmp_path),
        "k int, v int",
        ["k"],
        partition_by_hash("k", 2),
        max_pieces=3,
    )
    rng, expected = Random(3), {}
    for batch_id in range(11):
        keys = rng.sample([None, *range(6)], 3)
        changes = {key: rng.choice([batch_id, None]) for key in keys}
        keyed.upsert(
            table("k int, v int", changes.items()), str(batch_id), F.col("v").isNull()
        )
        expected = {k: v for k, v in (expected | changes).items() if v is not None}
        assert dict(collect_rows(keyed.read())) == expected
        assert len({Path(file).parent for file in keyed.read().inputFiles()}) <= 2 * 3
    lookup_keys = table("k int", [(None,), (1,), (4,)])
    expected_matches = {
        key: value for key, value in expected.items() if key in (None, 1, 4)
    }
    assert dict(collect_rows(keyed.lookup(lookup_keys))) == expected_matches


def test_lookup_with_late_row_reads_only_matching_day_partitions(
    spark, table, tmp_path
):
    keyed = KeyedTable(
        spark, str(tmp_path), "ts timestamp", ["ts"], partition_by_day("ts")
    )
    keyed.upsert(table("ts timestamp", [(ago(days=n),) for n in range(20)]), "history")
    matches = keyed.lookup(table("ts timestamp", [(ago(),), (ago(days=19),)]))
    assert len(matches.inputFiles()) == len(collect_rows(matches)) == 2


def test_commit_log_listings_are_bounded_by_page_size(spark, tmp_path, monkeypatch):
    listings, child_names = [], files.child_names

    def record_listing(*args):
        listings.append(child_names(*args))
        return listings[-1]

    monkeypatch.setattr("opsflow.sources.commits.MARKERS_PER_PAGE", 3)
    monkeypatch.setattr(files, "child_names", record_listing)
    log = CommitLog(spark, str(tmp_path))
    commits = [log.commit(f"batch {n}", log.new_folder()) for n in range(20)]
    assert log.commits() == commits and [commit.number for commit in commits] == list(
        range(20)
    )
    assert [log.find(f"batch {n}") for n in (0, 19, 20)] == [
        commits[0],
        commits[19],
        None,
    ]
    assert max(map(len, listings)) == 3


def test_materialized_writes_to_shared_dir_and_cleans_up_on_exit(spark):
    with materialized(spark.range(3)) as df:
        (scratch_dir,) = {file.rpartition("/")[0] for file in df.inputFiles()}
        assert get_shared_dir(spark).removeprefix("file:") in scratch_dir
        assert files.child_names(spark, scratch_dir)
    assert files.child_names(spark, scratch_dir) == []


def test_shared_dir_must_be_configured_on_cluster():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session)


def test_jdbc_predicates_cover_day_without_overlap(spark):
    minutes = spark.range(-5, 1445).selectExpr(
        "TIMESTAMP '2026-07-14 00:00:00' + make_dt_interval(0, 0, int(id)) AS created_at"
    )
    match_count = sum(
        F.expr(predicate).cast("int")
        for predicate in build_day_predicates(date(2026, 7, 14), 7)
    )
    assert [n for (n,) in collect_rows(minutes.select(match_count))] == [0] * 5 + [
        1
    ] * 1440 + [0] * 5


def test_jdbc_rows_are_cast_to_declared_schema(table):
    source_schema = """
        STATUS string, ID int, MEMBER_ID string, AMOUNT decimal(8,2), DESCRIPTION string,
        CREATED_AT timestamp, NOTES string
    """
    session = Mock()
    session.read.jdbc.return_value = table(
        source_schema, [("new", 1, "m", 2, "", at("2026-07-14"))]
    )
    claims = read_claims_of_day(session, "jdbc:none", date(2026, 7, 14), connections=3)
    assert claims.dtypes == table("raw_claims", []).dtypes
    assert collect_rows(claims) == [(1, "m", 2, "", "new", at("2026-07-14"))]
    assert len(session.read.jdbc.call_args.kwargs["predicates"]) == 3
