"""Entry points for triage.

Jobs that decide claims write under ``output_dir``. A run is identified by its scorer, ``as_of`` and
claim selection. Restarts are idempotent: they resume the run without deciding any claim twice. Jobs
never update a claim's status, so a later run reprocesses it unless ``skip_decided`` is set.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from opsflow.clock import DEFAULT_AS_OF, to_utc
from opsflow.operators.checks import find_orphans
from opsflow.operators.period import Period
from opsflow.plans.triage import adhoc, answers, context, live, reports, rules, usage
from opsflow.plans.triage.records import TriageRecords, TriageRun
from opsflow.sources import files
from opsflow.sources.scratch import materialize, resolve_output_dir
from opsflow.sources.tables import read_table, read_tables, replace_table


def triage_context(
    spark: SparkSession, data_dir: str, claim_ids: Sequence[int] | None = None
) -> DataFrame:
    """Enrich pending or specified claims with sanitized text, policy and recent claim history."""
    claims, policies = read_tables(spark, data_dir, "triage_claims", "member_policies")
    return context.build_claim_context(
        context.select_claims_for_triage(claims, claim_ids), claims, policies
    )


def triage_by_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    claim_ids: Sequence[int] | None = None,
    skip_decided: bool = False,
) -> DataFrame:
    """Apply the triage rules to pending or specified claims and log the decisions."""
    run = TriageRun("rules", as_of, claim_ids, skip_decided)
    records = TriageRecords(spark, resolve_output_dir(spark, output_dir))
    claims, policies = read_tables(spark, data_dir, "triage_claims", "member_policies")
    claim_context = context.build_claim_context(
        records.due(claims, run), claims, policies
    )
    decisions = materialize(rules.apply_triage_rules(claim_context))
    records.append_decisions(rules.to_outcomes(decisions), run)
    return decisions


def triage_batch_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    claim_ids: Sequence[int] | None = None,
    skip_decided: bool = False,
    model_name: str = "recorded",
) -> DataFrame:
    """Triage pending or specified claims from recorded model turns; log decisions and usage."""
    run = TriageRun(model_name, as_of, claim_ids, skip_decided)
    records = TriageRecords(spark, resolve_output_dir(spark, output_dir))
    claims, turns = read_tables(spark, data_dir, "triage_claims", "triage_turns")
    outcomes = materialize(
        answers.build_triage_outcomes(records.due(claims, run), turns)
    )
    records.record(outcomes, run)
    return outcomes


def triage_with_model(
    spark: SparkSession,
    data_dir: str,
    model: live.LanguageModel,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    claim_ids: Sequence[int] | None = None,
    skip_decided: bool = False,
    budget: answers.Budget = answers.DEFAULT_BUDGET,
) -> DataFrame:
    """Triage pending or specified claims by calling a language model; log decisions and usage.

    Conversations are persisted in batches, so a restart only calls the model for conversations
    that were unfinished or had a failed call.
    """
    run = TriageRun(model.name, as_of, claim_ids, skip_decided)
    records = TriageRecords(spark, resolve_output_dir(spark, output_dir))
    claims, policies = read_tables(spark, data_dir, "triage_claims", "member_policies")
    target_claims = records.due(claims, run)
    turns_table = records.model_turns(run)
    live.store_conversations(
        context.build_claim_context(target_claims, claims, policies),
        model,
        turns_table,
        budget,
    )
    outcomes = materialize(
        answers.build_triage_outcomes(
            target_claims, live.get_latest_attempts(turns_table.read()), budget
        )
    )
    records.record(outcomes, run, attempt=len(turns_table.log.commits()))
    return outcomes


def pending_triage_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pending claims ordered by ID, with the member's plan type if available."""
    claims, policies = read_tables(spark, data_dir, "triage_claims", "member_policies")
    queue = context.select_claims_for_triage(claims).select(
        "claim_id", "member_id", "claim_type", "amount_eur"
    )
    queue_with_policy = context.with_policy(queue, policies)
    return queue_with_policy.select(
        *queue.columns, "policy_found", "plan_type"
    ).orderBy("claim_id")


def decided_claim_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up sanitized details for each claim in the decision log, flagging missing claims."""
    claims, decisions = read_tables(spark, data_dir, "triage_claims", "decisions")
    return context.with_claim_details(
        decisions.select("claim_id").dropna().distinct(), claims
    )


def sanitize_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate claim descriptions and remove prompt injection phrases."""
    return context.sanitize_claims(read_table(spark, data_dir, "triage_claims"))


def parse_model_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and validate the decision in each recorded model answer."""
    turns = read_table(spark, data_dir, "triage_turns")
    replies = turns.where(turns["stop_reason"] == "end_turn").select(
        "claim_id", "turn", "reply"
    )
    return answers.parse_replies(replies.distinct())


def triage_budget_breaker(
    spark: SparkSession, data_dir: str, budget: answers.Budget = answers.DEFAULT_BUDGET
) -> DataFrame:
    """Check conversations against the turn and token budget and report actual token usage."""
    return answers.compute_token_usage(
        answers.replay_turns(read_table(spark, data_dir, "triage_turns"), budget)
    )


def push_usage_gauges(
    spark: SparkSession, data_dir: str, output_dir: str, push_id: str
) -> DataFrame:
    """Update the per-claim usage gauges from a batch of decisions and return them."""
    gauges = TriageRecords(spark, output_dir).gauges
    gauges.push(read_table(spark, data_dir, "decisions"), push_id)
    return gauges.read()


def triage_usage_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate claims, tokens, cost, latency and breaker trips per decision, with colour bands."""
    return usage.summarize_usage(read_table(spark, data_dir, "decisions"))


def triage_cost_timeline(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Report hourly claim counts and cost, using each claim's latest decision as of that hour."""
    return usage.build_cost_timeline(
        read_table(spark, data_dir, "decisions"), Period(start, end)
    )


def triage_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's decision mix and backtest its automatic decisions against handlers'."""
    return reports.backtest_models(
        *read_tables(spark, data_dir, "decisions", "triage_claims")
    )


def weekly_triage_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Write decisions and cost per week, aligned to end at ``as_of``, and a latest-week summary."""
    root = resolve_output_dir(spark, output_dir)
    summary = reports.summarize_weekly_decisions(
        read_table(spark, data_dir, "decisions"), to_utc(as_of).weekday()
    )
    weekly_report = replace_table(summary, root, "weekly_triage")
    files.write_text(
        spark, f"{root}/weekly_triage.txt", reports.format_latest_week(weekly_report)
    )
    return weekly_report


def triage_daily_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check daily triage metrics for drift, high latency, breaker trips and overspending."""
    return reports.summarize_daily_health(read_table(spark, data_dir, "decisions"))


def decision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every decision with its claim's type and amount, newest first."""
    decisions, claims = read_tables(spark, data_dir, "decisions", "triage_claims")
    return reports.join_decisions_with_claims(decisions, claims)


def low_confidence_audit(
    spark: SparkSession, data_dir: str, min_confidence: float = answers.MIN_CONFIDENCE
) -> DataFrame:
    """List low-confidence decisions and flag those that bypassed the confidence threshold."""
    return reports.get_low_confidence_decisions(
        read_table(spark, data_dir, "decisions"), min_confidence
    )


def orphan_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find decisions that reference nonexistent claims."""
    decisions, claims = read_tables(spark, data_dir, "decisions", "triage_claims")
    logged_decisions = decisions.select("triage_id", "claim_id", "created_at")
    return find_orphans(logged_decisions, claims, "claim_id", child_id="triage_id")


def undelivered_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find submitted claims that have no decision."""
    messages, decisions = read_tables(spark, data_dir, "inbound_messages", "decisions")
    return reports.find_undecided_submissions(messages, decisions)


def warehouse_adhoc_sql(
    spark: SparkSession,
    data_dir: str,
    sql: str = adhoc.OUTCOMES_BY_CLAIM_TYPE_SQL,
    args: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a query over the ``claims``, ``triage_decisions`` and ``daily_model_cost`` views."""
    adhoc.register_views(*read_tables(spark, data_dir, "triage_claims", "decisions"))
    return adhoc.run_query(spark, sql, args)
