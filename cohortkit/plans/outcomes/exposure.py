"""Time at risk: the days on which a former member could have been admitted to hospital."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.flags import case_when
from cohortkit.operators.reshape import append, make_struct, stack_structs
from cohortkit.operators.spell_sets import sweep_spells
from cohortkit.plans.disability import histories, levels
from cohortkit.plans.disability.scales import HIGH_LEVEL
from cohortkit.plans.service import cohort
from cohortkit.plans.service.rules import ServiceRules
from cohortkit.plans.service.signals import explode_life_event_parties
from cohortkit.sources.release import Release

INPUTS = (*cohort.INPUTS, *levels.INPUTS, "person_details")
SPELLS_TABLE = "time_at_risk"
RATES_TABLE = "admission_rates"
DAYS_PER_YEAR = 365.25


def build_time_at_risk(
    release: Release, study_start: date, study_end: date, rules: ServiceRules
) -> DataFrame:
    """Build spells when members are alive, resident and out of service, split by difficulty ``level``.

    Time at risk starts no earlier than a member's first evidence of service. For anyone who was
    ever on the defence payroll, it covers only the time between and after their payroll spells.
    ``n_admissions`` counts the days in a spell on which a hospital stay began.
    """
    deaths = explode_life_event_parties(release["life_events"]).filter(
        F.col("party") == "deceased"
    )
    hospital_stays = release["agency_records"].filter(F.col("dataset") == "hospital")
    resident_spells = release["person_details"].select(
        "uid", F.inline("resident_spells")
    )
    disability_spells = histories.spells(
        levels.build_disability_records(release)
    ).filter(F.col(histories.TYPE_COLUMN) == "any")
    level_by_set_name = {f"level_{level}": level for level in range(HIGH_LEVEL + 1)}
    level_set_name = F.concat(F.lit("level_"), histories.LEVEL_COLUMN)
    timeline = append(
        _build_service_spells(
            cohort.evidence(release, rules), F.lit(study_start), F.lit(study_end)
        ),
        stack_structs(
            resident_spells,
            ["uid"],
            [_spell_struct("resident", F.col("start_date"), F.col("end_date"))],
        ),
        stack_structs(
            deaths,
            ["uid"],
            [_spell_struct("dead", F.date_add("end_date", 1), F.lit(study_end))],
        ),
        stack_structs(
            hospital_stays,
            ["uid"],
            [_spell_struct("admitted", F.col("event_date"), F.col("event_date"))],
        ),
        stack_structs(
            disability_spells,
            ["uid"],
            [_spell_struct(level_set_name, F.col("startdate"), F.col("finishdate"))],
        ),
    )
    set_names = [
        "followed",
        "not_out",
        "resident",
        "dead",
        "admitted",
        *level_by_set_name,
    ]
    is_at_risk = (
        F.col("followed") & F.col("resident") & ~F.col("not_out") & ~F.col("dead")
    )
    # Wrap the level in a struct so that periods with a null level still have a non-null label.
    label = F.when(
        is_at_risk,
        make_struct(
            level=case_when(
                (F.col(name), level) for name, level in level_by_set_name.items()
            )
        ),
    )
    spells = sweep_spells(
        timeline, "uid", set_names, label, {"n_admissions": F.col("admitted")}
    )
    return spells.select(
        "uid", "start_date", "end_date", "label.level", "n_days", "n_admissions"
    )


def compute_admission_rates(spells: DataFrame) -> DataFrame:
    """Aggregate people, days at risk, admissions and admissions per 1,000 person-years by level."""
    rate_per_1000_years = 1000 * DAYS_PER_YEAR * F.sum("n_admissions") / F.sum("n_days")
    return spells.groupBy("level").agg(
        F.count_distinct("uid").alias("n_people"),
        F.sum("n_days").alias("n_days"),
        F.sum("n_admissions").alias("n_admissions"),
        rate_per_1000_years.alias("admissions_per_1000_years"),
    )


def _build_service_spells(
    evidence: DataFrame, study_start: Column, study_end: Column
) -> DataFrame:
    """Build each member's follow-up (``followed``) and exclusion (``not_out``) spells.

    The exclusion spells cover every month on the defence payroll and the time before the first one.
    """

    def to_exclusion_spell(month: Column, index: Column) -> Column:
        return _spell_struct(
            "not_out",
            F.when(index == 0, study_start).otherwise(month),
            F.last_day(month),
        )

    payroll_month = F.when(
        F.col("source") == cohort.PAYROLL_SOURCE, F.trunc("start_date", "month")
    )
    follow_up_spell = _spell_struct(
        "followed", F.greatest(F.col("first_date"), study_start), study_end
    )
    spells = F.array_append(
        F.transform(F.sort_array("months"), to_exclusion_spell), follow_up_spell
    )
    return (
        evidence.filter(F.isnotnull("start_date"))
        .groupBy("uid")
        .agg(
            F.min("start_date").alias("first_date"),
            F.collect_set(payroll_month).alias("months"),
        )
        .select("uid", F.inline(spells))
    )


def _spell_struct(
    set_name: Column | str, start_date: Column, end_date: Column
) -> Column:
    return make_struct(set_name=set_name, start_date=start_date, end_date=end_date)
