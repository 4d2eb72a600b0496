"""Approximate reports for very large inputs: sketches instead of exact distincts and sorts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.json import parse_additional_attributes

# Distinct contacts are counted in sketches of 2^14 registers: a relative standard deviation below 1%.
DISTINCT_LOG_REGISTERS = 14
# Percentile sketch accuracy: the rank error is at most 1/accuracy of the group size.
PERCENTILE_ACCURACY = 10_000
# Names at or above this share of template messages are reported.
TOP_SHARE = 0.01


def approx_active_contacts_daily(messages: DataFrame) -> DataFrame:
    """Estimated distinct incoming senders per account and UTC day (HyperLogLog sketches).

    A sketch starts as a short list of what it has seen and takes its full size only when
    a day has thousands of senders, so memory follows the senders and not the number of days.
    """
    m = messages.filter((F.col("message_type") == 0) & F.col("sender_id").isNotNull())
    return m.groupBy("account_id", F.to_date("created_at").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("sender_id", DISTINCT_LOG_REGISTERS)).cast("bigint").alias("approx_active_contacts")
    )


def approx_conversation_length_quantiles(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """Median and 90th percentile of messages per conversation, per account, from percentile sketches."""
    conv = conversations.select(F.col("id").alias("conversation_id"), "account_id")
    lengths = messages.groupBy("conversation_id").agg(F.count(F.lit(1)).alias("n")).join(conv, "conversation_id", "inner")
    q = F.percentile_approx("n", [0.5, 0.9], PERCENTILE_ACCURACY)
    out = lengths.groupBy("account_id").agg(F.count(F.lit(1)).alias("num_conversations"), q.alias("_q"))
    return out.select(
        "account_id",
        "num_conversations",
        F.col("_q")[0].cast("bigint").alias("p50_messages"),
        F.col("_q")[1].cast("bigint").alias("p90_messages"),
    )


def approx_top_templates(messages: DataFrame, share: float = TOP_SHARE) -> DataFrame:
    """Template names used by at least ``share`` of template messages, with their counts.

    Counting per name is a partial (map-side) aggregate, so its cost is one pass and
    a shuffle of one row per name and task. The overall total is an aggregate of its own,
    so the names are never gathered in one task.
    """
    name = parse_additional_attributes("additional_attributes").getField("template_params").getField("name")
    named = messages.select(name.alias("template_name")).filter(F.col("template_name").isNotNull())
    counts = named.groupBy("template_name").agg(F.count(F.lit(1)).alias("approx_count"))
    total = named.agg(F.count(F.lit(1))).scalar()
    return counts.filter(F.col("approx_count") >= total * share)
