"""Ad hoc SQL over triage data for analysts and reporting agents."""

import re
from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsflow.functions.times import utc_date
from opsflow.plans.triage.reports import summarize_daily_cost
from opsflow.plans.triage.usage import cost_usd
from opsflow.sources.scratch import materialize

OUTCOMES_BY_CLAIM_TYPE_SQL = """
    SELECT claim_type, decision, count(*) AS decisions, sum(amount_eur) AS amount_eur,
           sum(cost_usd) AS model_cost_usd
    FROM triage_decisions JOIN claims USING (claim_id)
    GROUP BY claim_type, decision
"""


def register_views(claims: DataFrame, decisions: DataFrame) -> None:
    """Register the ``claims``, ``triage_decisions`` and ``daily_model_cost`` temp views."""
    claims.createOrReplaceTempView("claims")
    decisions.select(
        "*",
        utc_date("created_at").alias("run_date"),
        cost_usd(F.col("input_tokens"), F.col("output_tokens")).alias("cost_usd"),
    ).createOrReplaceTempView("triage_decisions")
    summarize_daily_cost(decisions).createOrReplaceTempView("daily_model_cost")


def run_query(
    spark: SparkSession, sql: str, args: Mapping[str, object] | None = None
) -> DataFrame:
    """Run a query with named parameters from ``args``; return its result or one ``error`` row.

    The query runs eagerly so that runtime errors are reported the same way as syntax errors. It is
    wrapped in parentheses so that Spark rejects commands that modify tables or settings. This only
    guards against mistakes and is not a sandbox: a query can read anything the session can.
    """
    try:
        result = spark.sql(
            f"({sql.strip().removesuffix(';')}\n)", args=dict(args or {})
        )
        # Use positional column names, since the query's may be duplicated or invalid in files.
        positional_names = [f"column_{i}" for i in range(len(result.columns))]
        indexed = result.toDF(*positional_names).withColumn(
            "place", F.monotonically_increasing_id()
        )
        materialized = materialize(indexed)
        if re.search(r"order", sql, re.IGNORECASE):
            materialized = materialized.orderBy("place")
        return materialized.select(*positional_names).toDF(*result.columns)
    except (PySparkException, Py4JJavaError) as exc:
        cause = getattr(exc, "java_exception", None)
        message = cause.toString() if cause is not None else str(exc)
        return spark.range(1).select(
            F.lit(message.strip().partition("\n")[0]).alias("error")
        )
