"""DuckDB SQL fragments shared across subject areas."""

QUARTER_END = "last_day(date_trunc('quarter', quarter_start) + INTERVAL 2 MONTH)"

PAYROLL_DAYS = """
SELECT unnest(generate_series(DATE '2012-01-01', DATE '2022-05-31', INTERVAL 1 DAY))::DATE AS day
"""

RESIDENT_SPELLS = (
    "SELECT uid, unnest(resident_spells, recursive := true) FROM person_details"
)

RESIDENTS_2021 = f"""
SELECT uid FROM ({RESIDENT_SPELLS}) WHERE year(start_date) <= 2021 AND year(end_date) >= 2021
"""


def cast_integer_sql(column: str) -> str:
    """Return SQL that casts a string column to INT, or null unless it holds 1 to 9 digits."""
    return f"if(regexp_full_match({column}, ' *[0-9]{{1,9}} *'), try_cast({column} AS INT), NULL)"


def received_before(query: str, cutoff: str, tables: list[str]) -> str:
    """Wrap a query so it reads only rows of ``tables`` received before the cutoff timestamp."""
    filtered_ctes = ", ".join(
        f"{table} AS (FROM main.{table} WHERE received_at < TIMESTAMPTZ '{cutoff}')"
        for table in tables
    )
    return f"WITH {filtered_ctes} FROM ({query})"


def demographic_cells_sql(year: str) -> str:
    """Return ``col1`` and ``val1`` expressions that unpivot demographics to 8 rows per person."""
    age = f"({year} - birth_year::BIGINT)"
    return f"""
    unnest(['Age', 'Sex', 'European', 'Maori', 'Pacific', 'Asian', 'MELAA', 'Other']) AS col1,
    unnest([if({age} >= 90, '90+', {age}::VARCHAR)]
           || [sex_code, ethnicity_1, ethnicity_2, ethnicity_3, ethnicity_4, ethnicity_5,
               ethnicity_6]::VARCHAR[]) AS val1
    """
