"""Extract service signals from a stream of agency records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cohortkit.operators.changes import get_changed_rows
from cohortkit.plans.service import signals
from cohortkit.plans.service.rules import DEFAULT_RULES, ServiceRules
from cohortkit.sources.project_area import ProjectArea
from cohortkit.streaming.runtime import start

AGENCY_TABLE = "agency_signals"
VISA_TABLE = "visa_signals"
VISA_SCHEMA = "uid bigint, occ_code string, decision_date date"


def start_agency_signals(
    records_df: DataFrame,
    lookup_df: DataFrame,
    area: ProjectArea,
    rules: ServiceRules = DEFAULT_RULES,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that appends accident, border and hospital signals to :data:`AGENCY_TABLE`.

    Spark's file sink logs committed batches, so a restart does not write duplicates.
    """
    signals_df = signals.extract_agency_contact_signals(records_df, lookup_df, rules)
    output_path = area.declare(AGENCY_TABLE, signals_df.schema)
    writer = signals_df.writeStream.format("parquet").option("path", output_path)
    return start(writer, area, AGENCY_TABLE, trigger_interval)


def start_visa_signals(
    records_df: DataFrame,
    area: ProjectArea,
    rules: ServiceRules = DEFAULT_RULES,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that matches military visa occupations to their decisions.

    Each new signal is appended once. Whichever record arrives first is held in the visa
    application's streaming state, with no timeout.
    """
    area.declare(VISA_TABLE, StructType.fromDDL(VISA_SCHEMA))

    def append_new_signals(applications_df: DataFrame, _batch_id: int) -> None:
        existing_df = area.read(VISA_TABLE)
        decided_df = (
            signals.explode_decided_occupations(applications_df)
            .select(existing_df.columns)
            .distinct()
        )
        area.append(VISA_TABLE, get_changed_rows(existing_df, decided_df))

    writer = signals.aggregate_visa_applications(
        records_df, rules
    ).writeStream.outputMode("update")
    return start(
        writer.foreachBatch(append_new_signals), area, VISA_TABLE, trigger_interval
    )
