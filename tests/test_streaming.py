"""Test stream redelivery, late data and restarts. Malformed messages and logs are synthetic."""

import json
import os
from datetime import timedelta
from random import Random

import pytest

from opsflow.plans.alerts.jobs import alert_state_timeline
from opsflow.plans.claims.jobs import fraud_signals
from opsflow.plans.logs.jobs import log_error_rate
from opsflow.plans.security.jobs import detect_threats
from opsflow.streaming import jobs
from opsflow.streaming.claim_events import ClaimEventRouter
from opsflow.streaming.job import read_stream
from opsflow.streaming.log_ingest import label_lines
from opsflow.streaming.log_rates import ClosedErrorWindowStream, ErrorRateStream
from tests.building import ago, at, write_inbox_file, entries
from tests.comparing import assert_same_rows, collect_rows
from tests.odd_tables import generate_edge_case_tables
from tests.stopping import stopped_before_commit


@pytest.fixture
def feed(spark, tmp_path):
    """Write rows to the inbox, restart a job on the same directories, and return its output."""

    def run(job, table_name, rows, **options):
        return job(
            spark,
            write_inbox_file(tmp_path / "inbox", table_name, rows),
            f"{tmp_path}/out",
            **options,
        )

    return run


@pytest.mark.parametrize(
    ("stream_job", "batch_job", "table_name"),
    [
        (jobs.track_fraud_signals, fraud_signals, "raw_claims"),
        (jobs.track_error_rates, log_error_rate, "pod_logs"),
        (jobs.track_alert_states, alert_state_timeline, "metric_samples"),
        (jobs.track_threats, detect_threats, "security_events"),
    ],
)
def test_out_of_order_stream_matches_batch_result(
    spark, tables, feed, stream_job, batch_job, table_name
):
    rows = generate_edge_case_tables(seed=2)[table_name]
    Random(2).shuffle(rows)
    for batch_index in range(3):
        result = feed(stream_job, table_name, rows[batch_index::3])
    assert_same_rows(
        collect_rows(result),
        collect_rows(batch_job(spark, tables(**{table_name: rows}))),
    )


def make_claim_event(message_id, claim_id):
    body = {
        "claim_id": claim_id,
        "member_id": 0,
        "amount": 1,
        "timestamp": "2026-07-01T00:00:00Z",
    }
    return (
        message_id,
        "claims.submitted",
        ago(days=message_id),
        None,
        json.dumps(body),
    )


@pytest.fixture
def claims_dir(tables):
    claims = [(n, n, ago(days=1).date(), "dental", 10, "", "approved") for n in (1, 2)]
    return tables(
        triage_claims=claims, member_policies=[(1, "basic", 0, 99, ["dental"])]
    )


@pytest.mark.parametrize("step", ["decisions", "accepted", "dead_letters", "depths"])
def test_claim_event_stream_recovers_from_failure_at_any_write(
    spark, feed, claims_dir, tmp_path, step
):
    first_batch = [
        make_claim_event(1, 1),
        make_claim_event(2, 1),
        make_claim_event(3, 404),
        make_claim_event(4, "1"),
    ]
    with stopped_before_commit(step):
        feed(
            jobs.triage_claim_events,
            "inbound_messages",
            first_batch,
            data_dir=claims_dir,
        )
    second_batch = [*first_batch, make_claim_event(5, 1), make_claim_event(6, 2)]
    decisions = feed(
        jobs.triage_claim_events, "inbound_messages", second_batch, data_dir=claims_dir
    )
    expected = [(1, 1, "approve", "covered", 1), (2, 2, "review", "no_policy", 6)]
    assert sorted(collect_rows(decisions)) == expected
    router = ClaimEventRouter(spark, f"{tmp_path}/out", claims_dir)
    assert sorted(collect_rows(router.accepted.read(), "message_id")) == [
        (1,),
        (2,),
        (5,),
        (6,),
    ]
    dead_letters = sorted(
        collect_rows(router.dead_letters.read(), "message_id", "reason")
    )
    assert dead_letters == [(3, "unknown_claim"), (4, "bad_field")]
    assert collect_rows(router.depths.read(), "depth") == [(2,), (2,)]


def test_alert_fires_when_dead_letter_depth_exceeds_ten(
    spark, feed, claims_dir, tmp_path
):
    for count, alert in ((10, False), (11, True)):
        events = [make_claim_event(n, 404) for n in range(count)]
        dead_letters = feed(
            jobs.route_claim_events, "inbound_messages", events, data_dir=claims_dir
        )
        assert collect_rows(dead_letters, "depth_alert") == [(alert,)] * count
    depths = ClaimEventRouter(spark, f"{tmp_path}/out", claims_dir).depths.read()
    assert sorted(collect_rows(depths, "depth", "alert")) == [(10, False), (11, True)]


@pytest.mark.parametrize("step", ["signals", "counted_claims"])
def test_correction_reassigns_claim_to_new_member_exactly_once(feed, step):
    feed(
        jobs.track_fraud_signals,
        "raw_claims",
        [(1, "old", 10, "", "pending", ago(days=2))],
    )
    with stopped_before_commit(step):
        feed(
            jobs.track_fraud_signals,
            "raw_claims",
            [(1, "new", 7, "", "approved", ago(days=1))],
        )
    signals = feed(jobs.track_fraud_signals, "raw_claims", [])
    assert collect_rows(signals) == [("new", 1, 7, 7.0, 0, False)]


@pytest.mark.parametrize(
    "commits_before_stop", [0, 1], ids=["in a batch", "in the move"]
)
def test_claims_expire_from_signals_exactly_once_as_window_advances(
    feed, commits_before_stop
):
    def update_signals(days_elapsed, *claims):
        rows = [
            (n, member, amount, "", "", ago(days=age))
            for n, member, amount, age in claims
        ]
        signals = feed(
            jobs.track_fraud_signals, "raw_claims", rows, as_of=ago(days=-days_elapsed)
        )
        return sorted(collect_rows(signals, "member_id", "total_amount_30d"))

    assert update_signals(0, (1, "a", 1, 30), (2, "b", 2, 30)) == [("a", 1), ("b", 2)]
    with stopped_before_commit("counted_claims", after=commits_before_stop):
        update_signals(1, (3, "b", 5, 0), (4, "c", 9, 29))
    assert update_signals(2, (2, "b", 20, 0)) == [("b", 25)]
    with pytest.raises(ValueError, match="moved on"):
        update_signals(1)


def test_pending_period_survives_restarts_and_resets_on_late_sample(feed):
    def update_states(*samples):
        rows = [
            ("vault_core_unsealed", "pod=a", ago(seconds=s), value)
            for s, value in samples
        ]
        timeline = feed(jobs.track_alert_states, "metric_samples", rows).orderBy("tick")
        return [state for (state,) in collect_rows(timeline, "state")]

    update_states((120, 0))
    with stopped_before_commit("states"):
        update_states((60, 0))
    assert update_states((30, 0)) == [
        "pending",
        "pending",
        "firing",
        "firing",
        "firing",
    ]
    assert update_states((90, 1)) == ["pending", "pending", "pending", "firing"]


def error_line(minutes_ago):
    return (ago(minutes=minutes_ago), "shop", "a", "c", None, "ERROR")


def test_closed_windows_are_appended_once_and_ignore_late_data(feed):
    for minutes in ([60, 60], [30], [20], [60]):
        lines = map(error_line, minutes)
        windows = feed(
            jobs.track_error_rates, "pod_logs", lines, lateness=timedelta(minutes=15)
        )
    expected = [(ago(minutes=minutes), 2) for minutes in range(60, 55, -1)]
    assert sorted(collect_rows(windows, "tick", "error_lines")) == expected


def test_running_stream_exposes_open_windows(spark, tmp_path):
    job = ErrorRateStream(spark, f"{tmp_path}/out")
    inbox = write_inbox_file(tmp_path / "inbox", "pod_logs", [error_line(0)])
    query = job.start(read_stream(spark, inbox, "pod_logs"))
    try:
        while query.lastProgress is None:
            assert not query.awaitTermination(1)
        assert collect_rows(job.read(), "error_lines") == [(1,)] * 5
    finally:
        query.stop()


def test_threats_within_watermark_are_deduplicated_across_restarts(feed):
    def make_ptrace_event(event_id):
        return (event_id, ago(), "claims-app", {"kind": "ptrace", "container": "c"})

    for events in (
        [make_ptrace_event(1), make_ptrace_event(1)],
        [make_ptrace_event(1), make_ptrace_event(2)],
    ):
        findings = feed(
            jobs.track_threats, "security_events", events, lateness=timedelta(hours=1)
        )
    assert sorted(collect_rows(findings, "event_id")) == [(1,), (2,)]


def test_log_files_are_ingested_once_with_their_labels(spark, tables, tmp_path):
    pod = {
        "uid": 1,
        "kind": "Pod",
        "namespace": "shop",
        "name": "a_b+",
        "labels": entries(app="x"),
    }
    data_dir = tables(cluster_objects=[pod])
    timestamp = "2026-07-01T02:00:00.000001+02:00"

    def ingest(path, text):
        file = tmp_path / "pods" / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(text, encoding="utf-8")
        return jobs.ingest_log_files(
            spark, f"{tmp_path}/pods", f"{tmp_path}/out", data_dir
        )

    ingest("shop_a%5Fb+/main/0.log", f"{timestamp}  é \n{timestamp} \n{timestamp} \n")
    lines = ingest("shop_gone/side/0.log", "no time here\n")
    matched = (at("2026-07-01T00:00:00.000001"), "shop", "a_b+", "main", "x", None)
    unmatched = (None, "shop", "gone", "side", None, None, "no time here")
    assert_same_rows(
        collect_rows(lines),
        [(*matched, " é "), (*matched, ""), (*matched, ""), unmatched],
    )


def test_empty_names_are_decoded_from_file_path(table):
    lines = table(
        "value string, file_path string", [("text", "file:/logs/%25_%2525/%25/0.log")]
    )
    labelled = label_lines(lines, table("cluster_objects", []))
    assert collect_rows(labelled, "namespace", "pod", "container") == [("", "%", "")]


def test_late_sample_updates_multi_day_episode(spark, tables, feed):
    sealed_samples = [
        ("vault_core_unsealed", "pod=a", ago(minutes=4 * n), 0) for n in range(900)
    ]
    late_samples = [("vault_core_unsealed", "pod=a", ago(hours=55, minutes=1), 1)]
    feed(jobs.track_alert_states, "metric_samples", sealed_samples)
    stream_result = feed(jobs.track_alert_states, "metric_samples", late_samples)
    batch_result = alert_state_timeline(
        spark, tables(metric_samples=sealed_samples + late_samples)
    )
    assert_same_rows(collect_rows(stream_result), collect_rows(batch_result))


def test_windows_close_after_each_backlog_micro_batch(spark, tmp_path):
    for batch_index, minutes in enumerate([[60, 30], [60, 42], [0]]):
        batch_dir = tmp_path / "inbox" / str(batch_index)
        batch_dir.mkdir(parents=True)
        write_inbox_file(batch_dir, "pod_logs", map(error_line, minutes))
        os.utime(next(batch_dir.iterdir()), (1e9 + batch_index, 1e9 + batch_index))
    job = ClosedErrorWindowStream(spark, f"{tmp_path}/out", timedelta(minutes=10))
    job.run(read_stream(spark, f"{tmp_path}/inbox", "pod_logs", files_per_batch=1))
    expected = [
        (ago(minutes=m), 1)
        for m in (*range(60, 55, -1), 40, 39, 38, *range(30, 25, -1))
    ]
    assert sorted(collect_rows(job.read(), "tick", "error_lines")) == expected
