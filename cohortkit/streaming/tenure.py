"""Maintain each defence employee's tenure from a stream of payroll returns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cohortkit.operators.reshape import append
from cohortkit.plans.service.payroll import (
    filter_defence_payments,
    is_in_final_year,
    aggregate_daily_pay,
)
from cohortkit.plans.service.rules import DEFAULT_RULES, ServiceRules
from cohortkit.sources.project_area import ProjectArea
from cohortkit.sources.schemas import MONEY_TOTAL
from cohortkit.streaming.runtime import kept, start

TENURE_TABLE = "payroll_tenure"

# The last two columns hold streaming state: daily pay in the final year, and the ID of the
# batch that wrote the row.
TENURE_SCHEMA = f"""
    uid bigint, first_payment date, last_payment date, earnings_last12months {MONEY_TOTAL},
    ir_currentemployee int, final_year array<struct<period_date: date, gross: {MONEY_TOTAL}>>,
    batch_id bigint
"""


def start_tenure(
    payroll_df: DataFrame,
    area: ProjectArea,
    rules: ServiceRules = DEFAULT_RULES,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts one row per defence employee into :data:`TENURE_TABLE`.

    The last payment date never decreases, so pay from before the final year can be discarded.
    Each row therefore holds all the state that later batches need, in at most 367 daily entries.
    """
    area.declare(TENURE_TABLE, StructType.fromDDL(TENURE_SCHEMA))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with kept(aggregate_daily_pay(batch_df)) as batch_pay_df:
            existing_df = area.read(TENURE_TABLE, among=batch_pay_df.select("uid"))
            area.upsert(
                TENURE_TABLE,
                _compute_tenure_updates(existing_df, batch_pay_df, batch_id, rules),
                ["uid"],
            )

    payments_df = filter_defence_payments(payroll_df, rules).select(
        "uid", "period_date", "gross"
    )
    return start(
        payments_df.writeStream.foreachBatch(upsert_batch),
        area,
        TENURE_TABLE,
        trigger_interval,
    )


def read_tenure_table(area: ProjectArea) -> DataFrame:
    """Read the tenure table without its streaming state columns."""
    return area.read(TENURE_TABLE).drop("final_year", "batch_id")


def _compute_tenure_updates(
    existing_df: DataFrame, batch_pay_df: DataFrame, batch_id: int, rules: ServiceRules
) -> DataFrame:
    """Return updated rows for the people paid in a batch, or none if it was already applied."""
    state_df = existing_df.select(
        "uid", "first_payment", "batch_id", F.inline("final_year")
    )
    daily_pay_df = (
        append(state_df, batch_pay_df.withColumn("first_payment", F.col("period_date")))
        .repartition("uid")
        .groupBy("uid", "period_date")
        .agg(
            F.sum("gross").cast(MONEY_TOTAL).alias("gross"),
            F.min("first_payment").alias("first_payment"),
            F.max("batch_id").alias("batch_id"),
        )
    )
    tenure_df = daily_pay_df.groupBy("uid").agg(
        F.min("first_payment").alias("first_payment"),
        F.max("period_date").alias("last_payment"),
        F.collect_list(F.struct("period_date", "gross")).alias("days"),
        F.max("batch_id").alias("batch_id"),
    )
    last_payment = F.col("last_payment")
    final_year = F.filter(
        "days", lambda day: is_in_final_year(day["period_date"], last_payment)
    )
    earnings = F.aggregate(
        final_year,
        F.lit(0).cast(MONEY_TOTAL),
        lambda acc, day: (acc + day["gross"]).cast(MONEY_TOTAL),
    )
    return tenure_df.filter(~F.col("batch_id").eqNullSafe(batch_id)).withColumns(
        {
            "earnings_last12months": earnings,
            "ir_currentemployee": (last_payment >= rules.current_from).cast("int"),
            "final_year": final_year,
            "batch_id": F.lit(batch_id),
        }
    )
