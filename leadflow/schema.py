"""Schemas, stage names and the column sets shared by all jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# Funnel stages of a lead, in funnel order, exactly as the CRM spells them.
STAGES = ("Lead", "Contacted", "Quote Sent", "Negotiation", "Closed Won", "Closed Lost")
WON = "Closed Won"
LOST = "Closed Lost"
NEGOTIATION = "Negotiation"

# Column names of the six per-stage count columns of the pivots, in stage order.
STAGE_COLUMNS = ("lead", "contacted", "quote_sent", "negotiation", "closed_won", "closed_lost")

# Columns whose equality makes two export rows repeats of each other.
DEDUPE_KEY = (
    "lead_id",
    "last_name",
    "lead_source",
    "lead_status",
    "city",
    "age",
    "gender",
    "policy_type",
    "premium_amount",
    "follow_up_count",
    "agent_name",
)

RAW_LEADS_SCHEMA = T.StructType(
    [
        T.StructField("row_no", T.LongType(), False),
        T.StructField("lead_id", T.StringType(), False),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType(), False),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("lead_source", T.StringType()),
        T.StructField("lead_status", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("age", T.DoubleType()),
        T.StructField("gender", T.StringType()),
        T.StructField("policy_type", T.StringType()),
        T.StructField("premium_amount", T.DoubleType()),
        T.StructField("follow_up_count", T.DoubleType()),
        T.StructField("agent_name", T.StringType()),
        T.StructField("lead_date", T.StringType()),
        T.StructField("created_time", T.TimestampType(), False),
        T.StructField("modified_time", T.TimestampType(), False),
        T.StructField("exported_at", T.TimestampType(), False),
        T.StructField("description", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
    ]
)

LEAD_CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType(), False),
        T.StructField("lead_id", T.StringType(), False),
        T.StructField("changed_at", T.TimestampType(), False),
        T.StructField("received_at", T.TimestampType(), False),
        T.StructField("op", T.StringType(), False),
        T.StructField("lead_status", T.StringType()),
        T.StructField("follow_up_count", T.IntegerType()),
        T.StructField("premium_amount", T.DoubleType()),
        T.StructField("agent_name", T.StringType()),
    ]
)

DEALS_SCHEMA = T.StructType(
    [
        T.StructField("deal_id", T.LongType(), False),
        T.StructField("lead_id", T.StringType()),
        T.StructField("deal_name", T.StringType(), False),
        T.StructField("stage", T.StringType(), False),
        T.StructField("amount", T.DoubleType()),
        T.StructField("closing_date", T.DateType()),
        T.StructField("policy_type", T.StringType(), False),
        T.StructField("agent_name", T.StringType(), False),
        T.StructField("created_time", T.TimestampType(), False),
    ]
)

LEAD_COSTS_SCHEMA = T.StructType(
    [
        T.StructField("cost_id", T.LongType(), False),
        T.StructField("lead_source", T.StringType()),
        T.StructField("spend_month", T.DateType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("booked_at", T.TimestampType(), False),
    ]
)

# The raw columns a de-duplicated lead row keeps.
DEDUPED_COLUMNS = ("row_no", *DEDUPE_KEY, "lead_date")

# Premium of a cleaned lead: four decimals so that a median of two cent values survives.
PREMIUM_TYPE = T.DecimalType(12, 4)

# The twelve columns of a cleaned lead row, in order.
CLEAN_COLUMNS = (
    "lead_id",
    "last_name",
    "lead_source",
    "lead_status",
    "city",
    "age",
    "gender",
    "policy_type",
    "premium_amount",
    "follow_up_count",
    "agent_name",
    "lead_date",
)
