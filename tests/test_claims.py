"""Test the claims warehouse: thresholds, idempotent reruns and failure recovery."""

import json
from datetime import date
from pathlib import Path

import pytest

from opsflow.plans.claims import jobs, search
from opsflow.plans.claims.intake import REJECTED_FORMS_SCHEMA
from opsflow.plans.claims.quarters import (
    QuarterPartitioner,
    ReconciliationError,
    reconcile_row_counts,
)
from opsflow.plans.claims.warehouse import (
    ClaimsWarehouse,
    CleanClaimsTable,
    DataQualityError,
)
from opsflow.sources import schemas
from opsflow.sources.commits import AppendTable
from tests.building import ago, at
from tests.comparing import collect_rows
from tests.stopping import stopped_before_commit

DAY = date(2026, 7, 14)


def claim(
    claim_id, amount=10, created_at=ago(hours=1), member="m", status="approved", text=""
):
    return (claim_id, member, amount, text, status, created_at)


def test_cleaning_drops_invalid_versions_before_deduplicating(spark, tables, tmp_path):
    rows = [
        claim(None),
        claim(1, 0),
        claim(2, 0.01, ago(days=9)),
        claim(2, -1),
        claim(6, 1, None),
    ]
    rows += [claim(3, 1000), claim(4, 1000.01), claim(5, 5000), claim(6, 5000.01)]
    jobs.claims_clean(spark, tables(raw_claims=[claim(99)]), str(tmp_path))
    clean_df = jobs.claims_clean(spark, tables(raw_claims=rows), str(tmp_path))
    expected_tiers = {2: "low", 3: "low", 4: "medium", 5: "medium", 6: "high"}
    assert dict(collect_rows(clean_df, "claim_id", "amount_tier")) == expected_tiers
    assert spark.table("staged_claims").count() == 6


def test_members_are_flagged_only_above_thresholds(spark, tables):
    def make_history(member, num_claims=10, extra_amount=0, num_pending=5):
        statuses = ["pending"] * num_pending + ["approved"] * (num_claims - num_pending)
        amounts = [20000 - (num_claims - 1) + extra_amount] + [1] * (num_claims - 1)
        return [
            (a, ago(days=30), member, s) for a, s in zip(amounts, statuses, strict=True)
        ]

    rows = (
        make_history("at limit")
        + make_history("many", num_claims=11)
        + make_history("large", extra_amount=0.01)
    )
    rows += make_history("backlog", num_pending=6) + [
        (1, ago(days=30, microseconds=1), "at limit")
    ]
    data_dir = tables(
        raw_claims=[claim(claim_id, *row) for claim_id, row in enumerate(rows)]
    )
    flags = dict(
        collect_rows(jobs.fraud_signals(spark, data_dir), "member_id", "is_flagged")
    )
    assert flags == {"at limit": False, "many": True, "large": True, "backlog": True}
    assert jobs.fraud_signals(spark, data_dir, as_of=at("2026-07-16")).isEmpty()


def test_failed_quality_checks_preserve_last_published_release(spark, tables, tmp_path):
    data_dir = tables(
        raw_claims=[claim(1, created_at=None), claim(2), claim(2, 20, ago(hours=-1))]
    )
    warehouse = ClaimsWarehouse(spark, str(tmp_path))
    checks_df = jobs.claims_daily_etl(spark, data_dir, str(tmp_path), strict=True)
    assert collect_rows(checks_df, "passed", "published") == [(True, True)] * 8
    with pytest.raises(DataQualityError, match="staged_id_unique"):
        jobs.claims_daily_etl(
            spark, data_dir, str(tmp_path), date(2026, 7, 15), strict=True
        )
    assert warehouse.raw.read().count() == 3
    assert collect_rows(warehouse.published("claims_clean"), "claim_amount") == [
        (10,),
        (10,),
    ]
    assert collect_rows(warehouse.published("fraud_signals"), "total_amount_30d") == [
        (10,)
    ]


@pytest.mark.parametrize("step", ["raw_claims", "models"])
def test_retried_daily_run_resumes_and_loads_day_once(spark, table, tmp_path, step):
    warehouse = ClaimsWarehouse(spark, str(tmp_path))
    with stopped_before_commit(step):
        warehouse.run_day(table("raw_claims", [claim(1)]), DAY)
    assert warehouse.published("claims_clean") is None
    warehouse.run_day(table("raw_claims", [claim(2)]), DAY)
    assert collect_rows(warehouse.raw.read(), "id") == [(1,)]
    assert warehouse.status(DAY) == "published"
    assert len(list((tmp_path / "models" / "data").iterdir())) == 1


def test_empty_day_is_not_extracted_or_loaded(spark, table, tmp_path):
    warehouse = ClaimsWarehouse(spark, str(tmp_path))
    checks_df = warehouse.run_day(
        table("raw_claims", [claim(1, created_at=ago(days=5))]), DAY
    )
    assert collect_rows(checks_df, "rows_checked", "passed") == [(0, True)] * 8
    assert warehouse.extracted_days() == warehouse.loaded_days() == set()


def test_extract_rerun_overwrites_only_target_day(spark, table, tmp_path):
    warehouse = ClaimsWarehouse(spark, str(tmp_path))
    warehouse.extract(table("raw_claims", [claim(1, created_at=ago(days=5)), claim(2)]))
    warehouse.extract(
        table("raw_claims", [claim(3, created_at=ago(days=5)), claim(4)]), DAY
    )
    assert sorted(collect_rows(warehouse.read_extracts(), "id")) == [(1,), (4,)]


def test_restarted_load_appends_only_missing_days(spark, table, tmp_path):
    warehouse = ClaimsWarehouse(spark, str(tmp_path))
    warehouse.extract(
        table("raw_claims", [claim(n, created_at=ago(days=n)) for n in range(1, 6)])
    )
    with stopped_before_commit("raw_claims", after=1):
        warehouse.load(days_per_append=2)
    assert warehouse.raw.read().count() == 2
    assert (
        collect_rows(jobs.load_staged_claims(spark, str(tmp_path)), "row_count")
        == [(1,)] * 5
    )
    assert warehouse.load([DAY]) == warehouse.load([date(2020, 1, 1)], again=True) == []
    assert warehouse.load([DAY], again=True) == [DAY]
    assert warehouse.raw.read().count() == 6


def test_merge_keeps_highest_version_across_failures_and_replays(
    spark, tables, tmp_path
):
    first_dir = tables(
        raw_claims=[claim(1, 10, ago(days=3)), claim(2, 10), claim(3, 10, None)]
    )
    second_dir = tables(
        raw_claims=[claim(1, 5), claim(2, 99, ago(days=3)), claim(3, 11, None)]
    )

    def read_amounts():
        clean_df = CleanClaimsTable(spark, f"{tmp_path}/claims_current").read()
        return sorted(collect_rows(clean_df, "claim_id", "claim_amount"))

    jobs.merge_claims_load(spark, first_dir, str(tmp_path), "first")
    with stopped_before_commit("claims_current"):
        jobs.merge_claims_load(spark, second_dir, str(tmp_path), "second")
    assert read_amounts() == [(1, 10), (2, 10), (3, 10)]
    jobs.merge_claims_load(spark, second_dir, str(tmp_path), "second")
    jobs.merge_claims_load(spark, first_dir, str(tmp_path), "first again")
    assert read_amounts() == [(1, 5), (2, 10), (3, 11)]


def test_period_scan_matches_plain_filter_and_prunes_partitions(
    spark, tables, tmp_path
):
    times = [
        at(day) for day in ("2023-12-31", "2024-01-01", "2024-04-01", "2026-07-01")
    ]
    rows = [
        claim(n, created_at=time, status="pending")
        for n, time in enumerate([*times, None])
    ]
    data_dir = tables(raw_claims=rows)
    table_dir = tmp_path / "claims_by_quarter"
    report_df = jobs.claims_quarter_migration(spark, data_dir, str(tmp_path))
    expected_counts = {"default": 3, "2024_q1": 1, "2024_q2": 1, "all": 5}
    assert dict(collect_rows(report_df, "period", "table_rows")) == expected_counts
    partitioned_df = spark.read.parquet(str(table_dir))

    def scan_ids(start, end):
        return sorted(
            row[0]
            for row in collect_rows(
                QuarterPartitioner().scan(partitioned_df, start, end, "pending")
            )
        )

    assert scan_ids(times[0], at("2030-01-01")) == [0, 1, 2, 3]
    assert scan_ids(times[2], at("2026-07-01T00:00:01")) == [2, 3]
    # Corrupt the other partitions so that the scan fails unless they are pruned.
    for file in table_dir.glob("period=*/*.parquet"):
        if file.parent.name != "period=2024_q1":
            Path(file).write_bytes(b"not parquet")
    assert scan_ids(times[1], times[2]) == [1]


def test_reconciliation_fails_on_missing_rows(table):
    source_df = QuarterPartitioner().arrange(table("raw_claims", [claim(1), claim(2)]))
    with pytest.raises(ReconciliationError):
        reconcile_row_counts(source_df, source_df.where("id = 1"))


def test_intake_deduplicates_forms_across_runs(spark, tables, tmp_path):
    bodies = [
        '{"member_id": 7, "amount": "-5.005"}',
        '{"member_id": "m", "amount": 0}',
        "{",
    ]
    forms = [
        (n, "claims.post", ago(days=1), None, body) for n, body in enumerate(bodies)
    ]
    for batch in (forms[:2], forms + forms):
        jobs.claim_intake(spark, tables(inbound_messages=batch), str(tmp_path))
    claims_df = AppendTable(
        spark, f"{tmp_path}/submitted_claims", schemas.RAW_CLAIMS
    ).read()
    rejected_df = AppendTable(
        spark, f"{tmp_path}/rejected_forms", REJECTED_FORMS_SCHEMA
    ).read()
    stored_claims = [
        (member, str(amount))
        for member, amount in collect_rows(claims_df, "member_id", "amount")
    ]
    assert stored_claims == [("7", "-5.01")]
    reasons = sorted(collect_rows(rejected_df, "reject_reason", "body"))
    assert reasons == [("malformed", "{"), ("missing_field", bodies[1])]


def test_cache_json_round_trip_preserves_nulls(spark, tables):
    data_dir = tables(
        raw_claims=[claim(1, 1.5, text='"é"\n'), claim(None, None, None, status=None)]
    )
    ((ids, claims_json),) = collect_rows(
        jobs.member_cache_warmup(spark, data_dir), "claim_ids", "claims_json"
    )
    latest, undated = json.loads(claims_json)
    assert ids == [1, None]
    assert (latest["amount"], latest["description"]) == (1.5, '"é"\n')
    assert latest["created_at"] == "2026-07-14T23:00:00.000000+00:00"
    assert undated["id"] is undated["status"] is undated["created_at"] is None


def test_persisted_search_terms_match_inflected_queries(spark, tables, tmp_path):
    texts = [
        "Specialists' PHYSIOTHERAPY",
        "physiotherapist specialist",
        "x-rays of teeth",
        None,
    ]
    data_dir = tables(raw_claims=[claim(n, text=text) for n, text in enumerate(texts)])
    assert collect_rows(
        jobs.claim_text_search(spark, data_dir, str(tmp_path)), "id"
    ) == [(0,)]

    def search_ids(query):
        terms_dir = f"{tmp_path}/claim_search_terms"
        return collect_rows(
            jobs.claim_text_search(spark, "unused", query=query, table_dir=terms_dir),
            "id",
        )

    assert search_ids("the specialists of Physiotherapies") == [(0,)]
    assert search_ids("tooth x-ray") == [(2,)]
    assert search_ids("special") == search_ids("the") == []


@pytest.mark.parametrize(
    "forms",
    [
        *(
            "lens lenses",
            "headache headaches",
            "advise advised advising",
            "fit fitted fittings",
        ),
        *(
            "admit admitted admitting",
            "refer referred",
            "occur occurred",
            "cancel cancelled",
        ),
        *(
            "visit visited",
            "offer offered",
            "limit limited",
            "assist assisted",
            "twist twisted",
        ),
    ],
)
def test_word_form_expansion_is_symmetric(forms):
    assert all(
        set(forms.split()) <= search.expand_word_forms(word) for word in forms.split()
    )


def test_word_form_expansion_excludes_unrelated_words():
    assert "car" not in search.expand_word_forms("caring")
    assert "caring" not in search.expand_word_forms("car")
    assert search.expand_word_forms("news") == {
        "news"
    } and "news" not in search.expand_word_forms("new")
    assert search.expand_word_forms("specialist") == {"specialist", "specialists"}
    assert search.expand_word_forms("physiotherapies") == {
        "physiotherapy",
        "physiotherapies",
    }


def test_extract_rerun_removes_stale_extract_for_empty_day(spark, table, tmp_path):
    warehouse = ClaimsWarehouse(spark, str(tmp_path))
    day = ago(days=1).date()
    rows = [(n, "m", 5, "", "pending", ago(days=n)) for n in (1, 2)]
    warehouse.extract(table("raw_claims", rows))
    warehouse.extract(table("raw_claims", rows[1:]), day)
    assert collect_rows(warehouse.read_extracts(), "id") == [(2,)]
    warehouse.load()
    assert day not in warehouse.loaded_days()


def test_numeric_member_id_requires_integer_literal(spark, tables):
    members = ["1" * 40, "1000000000000000000.0", "7.0", "7"]
    forms = [
        (
            n,
            "claims.post",
            ago(),
            None,
            f'{{"member_id": 1.5, "member_id": {member}, "amount": 1}}',
        )
        for n, member in enumerate(members)
    ]
    results = sorted(
        collect_rows(jobs.claim_intake(spark, tables(inbound_messages=forms)))
    )
    assert [row[3] for row in results] == ["1" * 40, None, None, "7"]
