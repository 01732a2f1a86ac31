"""Report on policy and vulnerability findings stored in the inventory by external scanners."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsflow.functions.text import non_empty
from opsflow.operators.ranking import greatest_per_key, with_position
from opsflow.sources.tables import filter_live_objects_by_kind


def violations(objects: DataFrame) -> DataFrame:
    """Return the failed results of live policy reports, with their 1-based position in the report."""
    return (
        filter_live_objects_by_kind(objects, "PolicyReport")
        .select("uid", "namespace", F.posexplode("results").alias("place", "entry"))
        .where(F.col("entry.result") == "fail")
        .select(
            "uid",
            (F.col("place") + 1).alias("position"),
            "namespace",
            "entry.policy",
            "entry.rule",
            F.get("entry.resources", 0)["name"].alias("resource"),
            "entry.message",
        )
    )


def rank_policies(failed_results: DataFrame) -> DataFrame:
    """Rank policies by descending violation count, including the overall total on each row."""
    counts = failed_results.groupBy("policy").agg(F.count("*").alias("violations"))
    ranked = with_position(counts, [F.desc("violations"), F.asc_nulls_last("policy")])
    total = ranked.agg(F.sum("violations")).scalar().alias("total_violations")
    return ranked.select("policy", "violations", total, F.col("position").cast("int"))


def _count_fixable_findings(severity: str) -> Column:
    fixable_findings = F.filter(
        "scan.findings",
        lambda f: (f["severity"] == severity) & non_empty(f["fixed_version"]),
    )
    finding_keys = F.transform(
        fixable_findings, lambda f: F.array(f["finding_id"], f["package"])
    )
    return F.coalesce(F.array_size(F.array_distinct(finding_keys)), F.lit(0)).cast(
        "bigint"
    )


def evaluate_image_scans(objects: DataFrame) -> DataFrame:
    """Count fixable critical and high-severity findings in each image's latest scan.

    An image passes only if both counts are zero.
    """
    scans = (
        filter_live_objects_by_kind(objects, "VulnerabilityReport")
        .where(F.col("scan.image").isNotNull())
        .select(
            "scan.image",
            "created_at",
            F.col("uid").alias("report_uid"),
            _count_fixable_findings("CRITICAL").alias("fixable_critical"),
            _count_fixable_findings("HIGH").alias("fixable_high"),
        )
    )
    return (
        greatest_per_key(scans, ["image"], ["created_at", "report_uid"])
        .withColumn("passed", F.col("fixable_critical") + F.col("fixable_high") == 0)
        .drop("created_at")
    )
