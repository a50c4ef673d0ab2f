"""Track monthly payroll completeness per employer from a stream of payroll returns.

A payment can be refiled at any time, so deduplication needs the full payment history. A state
store would take many times the space of the payroll itself, so the history is kept in a Parquet
ledger partitioned by month. Each micro-batch reads only the partitions it affects and adds its
own ledger entries to the stored totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cohortkit.functions.dates import utc_date
from cohortkit.functions.flags import flag
from cohortkit.operators.reshape import append
from cohortkit.operators.skew import is_broadcastable
from cohortkit.sources.project_area import ProjectArea
from cohortkit.sources.schemas import MONEY_TOTAL
from cohortkit.streaming.runtime import start

TOTALS_TABLE = "employer_month_totals"
LEDGER_TABLE = "payroll_ledger"

TOTALS_KEY = ["employer_id", "month_start"]
PAYMENT_KEY = ["uid", "employer_id", "period_date", "gross"]
# An entry records a new payment, late or not, or retracts a late flag (n_payments=0, n_late=-1).
LEDGER_SCHEMA = """
    uid bigint, employer_id bigint, period_date date, gross decimal(12,2),
    n_payments int, n_late int, batch_id bigint, month_start date
"""

# A payment is late if it was first received more than this many days after its period.
FILING_DEADLINE_DAYS = 60


def start_employer_totals(
    payroll_df: DataFrame, area: ProjectArea, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates :data:`TOTALS_TABLE`, deduplicating repeated and refiled rows.

    Retries are idempotent: a replayed batch appends only the entries missing from the ledger,
    and the totals table records the last batch ID it includes.
    """
    is_late = F.datediff(utc_date("received_at"), "period_date") > FILING_DEADLINE_DAYS
    area.declare(LEDGER_TABLE, StructType.fromDDL(LEDGER_SCHEMA))
    ledger_df = area.read(LEDGER_TABLE)
    area.declare(TOTALS_TABLE, _aggregate_totals(_entries_to_totals(ledger_df)).schema)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal ledger_df
        last_batch_id = area.basis(TOTALS_TABLE).get("batch_id")
        if last_batch_id == batch_id:
            return
        # The first batch, often the whole backlog, has no other partitions to prune.
        month_filter = (
            F.isnotnull("month_start")
            if last_batch_id is None
            else _month_partition_filter(batch_df)
        )
        new_entries_df = _get_new_ledger_entries(
            ledger_df.filter(month_filter), batch_df
        ).withColumns(
            {"batch_id": F.lit(batch_id).cast("bigint"), "month_start": _month_start()}
        )
        area.append(
            LEDGER_TABLE,
            new_entries_df.hint("rebalance", "month_start"),
            ["month_start"],
        )
        # Re-read the ledger to include entries written by an interrupted attempt at this batch.
        # This query is the ledger's only writer, so the next batch can reuse the file listing.
        ledger_df = area.read(LEDGER_TABLE)
        batch_entries_df = ledger_df.filter(
            month_filter & (F.col("batch_id") == batch_id)
        )
        existing_df = area.read(TOTALS_TABLE).filter(month_filter)
        totals_df = _aggregate_totals(
            append(existing_df, _entries_to_totals(batch_entries_df)),
            F.count("batch_id").alias("n_entries"),
        )
        changed_df = totals_df.filter(F.col("n_entries") > 0)
        area.upsert(TOTALS_TABLE, changed_df, TOTALS_KEY, None, {"batch_id": batch_id})

    payments_df = payroll_df.select(*PAYMENT_KEY, flag(is_late).alias("is_late"))
    return start(
        payments_df.writeStream.foreachBatch(upsert_batch),
        area,
        TOTALS_TABLE,
        trigger_interval,
    )


def _month_start() -> Column:
    return F.trunc("period_date", "month")


def _month_partition_filter(batch_df: DataFrame) -> Column:
    """Build a filter on the batch's months, using literals to enable partition pruning."""
    return F.col("month_start").isin(
        batch_df.agg(F.collect_set(_month_start())).first()[0]
    )


def _get_new_ledger_entries(ledger_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return entries for new payments, and retractions for late ones now known to be on time."""
    if is_broadcastable(batch_df):
        ledger_df = ledger_df.join(batch_df, ["uid", "period_date"], "left_semi")
    was_late = F.sum("n_late").cast("int")
    is_late = F.least(was_late, F.min("is_late"))
    return (
        append(ledger_df, batch_df)
        .groupBy(PAYMENT_KEY)
        .agg(
            flag(was_late.isNull()).alias("n_payments"),
            (is_late - F.zeroifnull(was_late)).alias("n_late"),
        )
        .filter((F.col("n_payments") != 0) | (F.col("n_late") != 0))
    )


def _entries_to_totals(entries_df: DataFrame) -> DataFrame:
    return entries_df.withColumn(
        "total_gross", F.when(F.col("n_payments") == 1, F.col("gross"))
    )


def _aggregate_totals(partial_totals_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    return partial_totals_df.groupBy(TOTALS_KEY).agg(
        F.sum("n_payments").alias("n_payments"),
        F.sum("total_gross").cast(MONEY_TOTAL).alias("total_gross"),
        F.sum("n_late").alias("n_late"),
        *extra_aggs,
    )
