"""Factory functions for synthetic source rows."""

from decimal import Decimal

from tests.support.releases import day


def make_resident_row(uid, birth_year, since="2008-01-01", until="9999-12-31"):
    spell = dict(start_date=day(since), end_date=day(until))
    return dict(uid=uid, birth_year=birth_year, sex_code=1, resident_spells=[spell])


def make_payroll_row(uid, period_date, gross, employer=1):
    return dict(
        uid=uid,
        employer_id=employer,
        period_date=day(period_date),
        gross=Decimal(gross),
    )


def served(uid, until="2012-06-30"):
    return make_payroll_row(uid, until, 100, employer=7600001)


def make_benefit_row(uid, start, end):
    return dict(
        uid=uid,
        tier=1,
        serv_code="100",
        start_date=day(start),
        end_date=end and day(end),
    )


def make_death_row(uid, year, month=6):
    return dict(dataset="death", deceased_uid=uid, event_year=year, event_month=month)
