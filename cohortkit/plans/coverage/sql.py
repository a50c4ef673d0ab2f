"""Reference DuckDB SQL for the validation report."""

from cohortkit.plans.coverage.validation import UNIQUE_IDS
from cohortkit.plans.disability.scales import MEASURES
from cohortkit.plans.disability.sql import COMPLETED_DATE
from cohortkit.plans.sql import cast_integer_sql


def _invalid_integer_sql(column: str) -> str:
    return f"({column} IS NOT NULL AND {cast_integer_sql(column)} IS NULL)"


_CHECKS = {
    "difficulty_code": (
        "survey_responses WHERE dataset = 'census_2018'",
        " OR ".join(_invalid_integer_sql(f"dif_{measure}") for measure in MEASURES),
    ),
    "registration_month": (
        "life_events WHERE dataset IN ('birth', 'death')",
        "event_month NOT BETWEEN 1 AND 12 OR event_year NOT BETWEEN 1 AND 9999",
    ),
    "completed_text": (
        "health_assessments WHERE dataset = 'needs_assessment'",
        f"completed_text IS NOT NULL AND {COMPLETED_DATE} IS NULL",
    ),
    "provider_code": ("education_records", _invalid_integer_sql("provider_code")),
    "award_year": ("education_records", "award_year NOT BETWEEN 1 AND 9999"),
    **{
        column: (
            f"id_crosswalk WHERE dataset = '{dataset}'",
            f"count({column}) OVER (PARTITION BY {column}) > 1",
        )
        for column, dataset in UNIQUE_IDS.items()
    },
}

SOURCE_VALIDATION_REPORT = " UNION ALL ".join(f"""
    SELECT '{name}' AS check_name, count(*) AS n_rows, count(*) FILTER (fails) AS n_bad
    FROM (SELECT {failure_condition} AS fails FROM {from_clause})
    """ for name, (from_clause, failure_condition) in _CHECKS.items())
