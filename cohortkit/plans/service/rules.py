"""Configurable rules for identifying military service."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date


@dataclass(frozen=True)
class ServiceRules:
    """Code lists, defence employer IDs and cutoff dates, configurable per job."""

    # Six-digit occupation codes: senior officer, commissioned officer, senior NCO, other ranks.
    occupations: tuple[str, ...] = ("111212", "139111", "139211", "441111")
    # Defence industry codes.
    industries: tuple[str, ...] = ("O760000",)

    # Armed forces codes in the older or coarser classifications used by individual sources.
    early_survey_occupations: tuple[str, ...] = ("011",)
    early_survey_industries: tuple[str, ...] = ("M820",)
    border_occupation_groups: tuple[str, ...] = ("1392", "4411")
    hospital_1990_occupations: tuple[str, ...] = ("0111",)
    hospital_1999_occupations: tuple[str, ...] = ("5155",)
    five_digit_occupation: str = "51551"
    accident_labels: tuple[str, ...] = ("ARMED FORCES",)

    # Service-related payment codes for tiers 1 (pensions), 2 (supplements) and 3 (lump sums).
    pension_codes: tuple[str, ...] = ("181",)
    supplement_codes: tuple[str, ...] = ("202", "208", "209", "210", "271")
    lump_sum_codes: tuple[str, ...] = ("250", "260", "263", "270", "271", "272")

    # Defence employer IDs and the maximum amount treated as a token payment.
    employer_ids: tuple[int, ...] = (7600001,)
    token_amount: int = 5

    # People paid on or after this date are current employees.
    current_from: date = date(2021, 5, 1)
    # Years for which an employee<year> column is generated.
    employee_years: tuple[int, ...] = (2019, 2021)
    # Cutoff date per status column. The column is 1 for people with no defence pay on or after it.
    former_cutoffs: Mapping[str, date] = field(
        default_factory=lambda: {
            "former_2019": date(2019, 1, 1),
            "former_1_year_2019": date(2018, 1, 1),
            "former_2021": date(2021, 1, 1),
            "former_1_year_2021": date(2020, 1, 1),
        }
    )

    @classmethod
    def from_toml(cls, text: str) -> ServiceRules:
        """Parse rules from a TOML document keyed by field name. Omitted fields use their defaults."""
        overrides = tomllib.loads(text)
        return cls(
            **{k: tuple(v) if isinstance(v, list) else v for k, v in overrides.items()}
        )


DEFAULT_RULES = ServiceRules()
