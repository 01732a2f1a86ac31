"""Validation of submitted claim forms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsflow.functions import json
from opsflow.functions.logic import first_matching_key
from opsflow.sources import schemas
from opsflow.sources.commits import AppendTable
from opsflow.sources.tables import get_channel_messages

FORM_CHANNEL = "claims.post"
MAX_MEMBER_ID_LENGTH = 50
REJECTED_FORMS_SCHEMA = (
    "message_id bigint, received_at timestamp, reject_reason string, body string"
)


def validate_forms(messages: DataFrame) -> DataFrame:
    """Return one row per form: a pending claim if valid, otherwise its ``reject_reason`` and body.

    The message id is used as the claim id, so redelivery cannot create a duplicate claim.
    Negative amounts are accepted here and filtered out in staging.
    """
    forms = json.with_json_object(get_channel_messages(messages, FORM_CHANNEL), "body")
    member_id_text = json.string_at("doc", "member_id")
    parsed = forms.withColumns(
        {
            "member_id": F.coalesce(
                F.when(
                    F.length(member_id_text) <= MAX_MEMBER_ID_LENGTH, member_id_text
                ),
                json.integer_text_at("doc", "body", "member_id"),
            ),
            "amount": json.numeric_text_at("doc", "amount").try_cast("decimal(10,2)"),
        }
    )
    has_missing_field = json.is_blank_at("doc", "member_id") | json.is_blank_at(
        "doc", "amount"
    )
    reject_reason = first_matching_key(
        {
            "malformed": F.col("doc").isNull(),
            "missing_field": has_missing_field,
            "invalid_value": F.col("member_id").isNull() | F.col("amount").isNull(),
        }
    )
    is_description_missing = json.value_at("doc", "description").isNull()
    claim_columns = {
        "claim_id": F.col("message_id"),
        "member_id": F.col("member_id"),
        "amount": F.col("amount"),
        "description": F.when(is_description_missing, "").otherwise(
            json.string_at("doc", "description")
        ),
        "status": F.lit("pending"),
        "created_at": F.col("received_at"),
    }
    is_valid = F.col("reject_reason").isNull()
    return parsed.withColumn("reject_reason", reject_reason).select(
        "message_id",
        "reject_reason",
        *[F.when(is_valid, value).alias(name) for name, value in claim_columns.items()],
        "received_at",
        F.when(~is_valid, F.col("body")).alias("body"),
    )


def store_forms(forms: DataFrame, root: str) -> None:
    """Idempotently append validated forms to ``submitted_claims`` or ``rejected_forms``."""
    is_valid = F.col("reject_reason").isNull()
    claims = AppendTable(
        forms.sparkSession, f"{root}/submitted_claims", schemas.RAW_CLAIMS
    )
    claims.append_missing(
        forms.where(is_valid).withColumnRenamed("claim_id", "id"), "id"
    )
    quarantine = AppendTable(
        forms.sparkSession, f"{root}/rejected_forms", REJECTED_FORMS_SCHEMA
    )
    quarantine.append_missing(forms.where(~is_valid), "message_id")
