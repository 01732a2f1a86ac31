"""Log search queries. ``labels`` are column equality filters, such as ``{"app": "backend"}``."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsflow.functions import json, logic
from opsflow.functions.times import in_time_range
from opsflow.namespaces import DEFAULT_NAMESPACE
from opsflow.operators.ranking import with_position
from opsflow.operators.tagging import tag_matches
from opsflow.sources.scratch import materialize

ERROR_WORDS = ("error", "ERROR")
BACKEND_LABELS = {"namespace": DEFAULT_NAMESPACE, "app": "backend"}


def _matches_labels(labels: Mapping[str, str]) -> Column:
    return logic.all_of(F.col(name) == value for name, value in labels.items())


@dataclass(frozen=True)
class LineSearch:
    """Case-sensitive substring search over log lines.

    A line must contain at least one term in ``any_of``, if given, and no term in ``none_of``.
    """

    labels: Mapping[str, str] = field(default_factory=dict)
    any_of: Sequence[str] = ()
    none_of: Sequence[str] = ()

    def condition(self) -> Column:
        """Build the filter predicate for this search."""
        contains = F.col("line").contains
        is_included = (
            logic.any_of(map(contains, self.any_of)) if self.any_of else F.lit(True)
        )
        return (
            _matches_labels(self.labels)
            & is_included
            & ~logic.any_of(map(contains, self.none_of))
        )


@dataclass(frozen=True)
class FieldSearch:
    """Search for JSON lines whose field at ``path``, extracted by ``read``, satisfies ``test``."""

    path: str
    read: Callable[[str, str], Column]
    test: Callable[[Column], Column]
    labels: Mapping[str, str] = field(default_factory=dict)


INCIDENT_LINE_SEARCHES = {
    "errors": LineSearch({"namespace": DEFAULT_NAMESPACE}, any_of=ERROR_WORDS),
    "backend_activity": LineSearch(BACKEND_LABELS, none_of=["GET /health"]),
}

INCIDENT_FIELD_SEARCHES = {
    "server_errors": FieldSearch(
        "status",
        json.number_at,
        lambda status: status >= 500,
        {"namespace": DEFAULT_NAMESPACE},
    ),
    "store_responses": FieldSearch(
        "type", json.string_at, lambda kind: kind == "response"
    ),
    "build_access": FieldSearch(
        "auth.display_name", json.string_at, lambda name: name.contains("build")
    ),
}


def search_lines(logs: DataFrame, searches: Mapping[str, LineSearch]) -> DataFrame:
    """Run all line searches in a single scan, returning one row per search and matching line."""
    conditions = {name: search.condition() for name, search in searches.items()}
    matches = tag_matches(logs, conditions, "search_name")
    return matches.select("search_name", "ts", "pod", "container", "line")


def search_fields(logs: DataFrame, searches: Mapping[str, FieldSearch]) -> DataFrame:
    """Run JSON field searches, returning one row per search and matching line.

    Lines are prefiltered so that only those that may contain a searched field are parsed.
    """
    is_candidate = logic.any_of(
        _matches_labels(search.labels) & json.may_have_fields("line", search.path)
        for search in searches.values()
    )
    conditions = {
        name: _matches_labels(search.labels)
        & search.test(search.read("doc", search.path))
        for name, search in searches.items()
    }
    parsed = json.with_json_object(logs.where(is_candidate), "line")
    matches = tag_matches(parsed, conditions, "search_name")
    return matches.select("search_name", "ts", "namespace", "pod", "line")


def build_timeline(
    logs: DataFrame, labels: Mapping[str, str], start: datetime, end: datetime
) -> DataFrame:
    """Build a timeline of the JSON log lines from ``start`` up to ``end``.

    Entries are formatted as ``<time> [<level>] <message>`` and numbered in timestamp order.
    """
    parsed = json.parse_json_objects(
        logs.where(_matches_labels(labels) & in_time_range("ts", start, end)), "line"
    )
    time, level, message = (
        F.coalesce(json.string_at("doc", name), F.lit(""))
        for name in ("time", "level", "message")
    )
    entry = F.concat(time, F.lit(" ["), level, F.lit("] "), message).alias("entry")
    # A materialized row ID lets duplicate lines be split across partitions, avoiding skew.
    row_id = F.monotonically_increasing_id().alias("serial")
    entries = materialize(parsed.select("ts", "pod", entry, row_id))
    return with_position(entries, entries.columns).select(
        "position", "ts", "pod", "entry"
    )
