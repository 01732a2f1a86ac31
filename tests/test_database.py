"""The database reports, worked out by hand. The statements and sessions are made up."""

import json
from decimal import Decimal

import pytest

from opsflow.plans.database import jobs
from tests.building import ago, write_tables
from tests.comparing import assert_same_rows, collect_rows

NOW = ago()
EARLIER = ago(hours=1)
IDLE = "idle in transaction"
LONG, OWN = "é" * 120, "TABLE pg_stat_statements"

# Text, calls, rows, and the total, mean, least, greatest and deviation of milliseconds.
STATEMENTS = [
    (LONG, 1001, 2001, 1005.0, 1.005, 0.5, 2.0, 0.125),
    ("b", 1000, 10, 3015.0, 3.0, 1.0, 9.0, None),
    (OWN, 2000, 4000, 8000.0, 4.0, 4.0, 4.0, 0.0),
]
SESSIONS = [
    (1, "claims", "u", "app", "a", IDLE, ago(seconds=2.5), LONG),
    (2, "claims", "u", "app", "a", IDLE, None, None),
    (3, "claims", "u", "app", "a", f"{IDLE} (aborted)", ago(seconds=9), ""),
    (4, "other", "u", "app", "a", IDLE, ago(seconds=99), ""),
    (None, "claims", None, None, None, None, None, None),
]
RELATIONS = [
    ("s", "t", None, 10239, None, None, None),
    ("s", "t", "used", 10240, 5, 6, 7),
    ("s", "t", "unused", 10240 * 1024, 0, 0, 0),
]


def parse_decimals(text: str) -> list[Decimal]:
    return [Decimal(number) for number in text.split()]


EXPECTED = {
    jobs.statement_stats: [
        ("n", "GET ? FROM t1 LIMIT ?", 2, 5, 4.0, 2.0, 1.0, 3.0, 1.0)
    ],
    jobs.slowest_statements: [
        ("db", 1, "b", 1000, *parse_decimals("3.00 3015.00 75.00"), None, 0),
        ("db", 2, LONG[:80], 1001, *parse_decimals("1.01 1005.00 25.00 0.13"), 1),
    ],
    jobs.costliest_statements: [
        ("db", 1, OWN, 2000, *parse_decimals("8.00 4.00 4.00 4.00")),
        ("db", 2, "b", 1000, *parse_decimals("3.02 3.00 1.00 9.00")),
        ("db", 3, LONG[:100], 1001, *parse_decimals("1.01 1.01 0.50 2.00")),
    ],
    jobs.n_plus_one_statements: [("db", 1, LONG[:100], 1001, 1, Decimal("1.01"))],
    jobs.sessions_by_state: [
        (1, "db", NOW, IDLE, 2, 3),
        (1, "db", NOW, f"{IDLE} (aborted)", 1, 9),
        (1, "db", NOW, None, 1, None),
    ],
    jobs.connection_saturation: [
        (1, "db", NOW, 64, 4, Decimal("6.3")),
        (2, "db", EARLIER, 0, 0, None),
    ],
    jobs.idle_transactions: [
        ("db", 1, 1, "u", "app", "a", 3, LONG[:80]),
        ("db", 2, 2, "u", "app", "a", None, None),
    ],
    jobs.index_usage: [
        ("db", 1, "s", "t", "unused", "10 MB", 0, 0, 0, True),
        ("db", 2, "s", "t", "used", "10 kB", 5, 6, 7, False),
    ],
    jobs.table_storage: [
        ("db", "s", "t", 10239, 10_496_000, 10_506_239, "10239 bytes", "10 MB", "10 MB")
    ],
    jobs.replication_lag: [("db", "r", 2, NOW, -1, 70)],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    snapshots = [
        (
            1,
            "db",
            NOW,
            64,
            STATEMENTS,
            SESSIONS,
            RELATIONS,
            [("r", 9, 10), ("r", 9, None)],
        ),
        (2, "db", EARLIER, 0, STATEMENTS * 2, None, RELATIONS, [("r", 80, 10)]),
    ]
    executions = [
        {"query": "GET 'it''s' FROM t1 LIMIT 1.5", "exec_ms": 1, "rows": 5},
        {"query": "GET '' FROM t1 LIMIT 20", "exec_ms": 3, "rows": "9"},
        {"query": "GET 1", "exec_ms": "3"},
    ]
    lines = [
        (NOW, "n", "p", "c", None, json.dumps(execution)) for execution in executions
    ]
    tables = {"db_snapshots": snapshots, "pod_logs": lines}
    return write_tables(tmp_path_factory.mktemp("database"), tables)


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_report_has_the_expected_values_and_types(spark, folder, job):
    def typed(rows: list[tuple]) -> list[tuple]:
        return [(*row, *map(type, row)) for row in rows]

    assert_same_rows(typed(collect_rows(job(spark, folder))), typed(EXPECTED[job]))
