"""Map each query that can be expressed in SQL to its reference SQL definition."""

from cohortkit.plans.border import queries as border
from cohortkit.plans.border import sql as border_sql
from cohortkit.plans.coverage import queries as coverage
from cohortkit.plans.coverage import sql as coverage_sql
from cohortkit.plans.disability import queries as disability
from cohortkit.plans.disability import sql as disability_sql
from cohortkit.plans.occupations import queries as occupations
from cohortkit.plans.occupations import sql as occupations_sql
from cohortkit.plans.outcomes import queries as outcomes
from cohortkit.plans.outcomes import sql as outcomes_sql
from cohortkit.plans.qualifications import queries as quals
from cohortkit.plans.qualifications import sql as quals_sql
from cohortkit.plans.refresh import queries as refresh
from cohortkit.plans.refresh import sql as refresh_sql
from cohortkit.plans.roll import queries as roll
from cohortkit.plans.roll import sql as roll_sql
from cohortkit.plans.service import queries as service
from cohortkit.plans.service import sql as service_sql

SQL_DEFINITIONS = {
    service.census_signals: service_sql.CENSUS_SIGNALS,
    service.labour_survey_signals: service_sql.LABOUR_SURVEY_SIGNALS,
    service.social_survey_signals: service_sql.SOCIAL_SURVEY_SIGNALS,
    service.accident_claim_signals: service_sql.ACCIDENT_CLAIM_SIGNALS,
    service.border_journey_signals: service_sql.BORDER_JOURNEY_SIGNALS,
    service.visa_signals: service_sql.VISA_SIGNALS,
    service.life_event_parties: service_sql.LIFE_EVENT_PARTIES,
    service.life_event_signals: service_sql.LIFE_EVENT_SIGNALS,
    service.hospital_signals: service_sql.HOSPITAL_SIGNALS,
    service.service_signals: service_sql.SERVICE_SIGNALS,
    service.defence_employer_discovery: service_sql.DEFENCE_EMPLOYER_DISCOVERY,
    service.payroll_tenure: service_sql.PAYROLL_TENURE,
    service.payroll_service_spells: service_sql.PAYROLL_SERVICE_SPELLS,
    service.pension_payments: service_sql.PENSION_PAYMENTS,
    service.pension_summary: service_sql.PENSION_SUMMARY,
    service.pension_receipt_ranges: service_sql.PENSION_RECEIPT_RANGES,
    service.pension_code_audit: service_sql.PENSION_CODE_AUDIT,
    service.pension_spell_checks: service_sql.PENSION_SPELL_CHECKS,
    service.service_cohort_build: service_sql.SERVICE_COHORT,
    service.cohort_release_upsert: service_sql.COHORT_CHANGES,
    service.cohort_first_identification: service_sql.COHORT_FIRST_IDENTIFICATION,
    service.cohort_source_labels: service_sql.COHORT_SOURCE_LABELS,
    service.cohort_source_overlap: service_sql.COHORT_SOURCE_OVERLAP,
    service.signal_payroll_timing: service_sql.SIGNAL_PAYROLL_TIMING,
    service.signal_classification_eras: service_sql.SIGNAL_CLASSIFICATION_ERAS,
    service.service_exit_bounds: service_sql.SERVICE_EXIT_BOUNDS,
    service.cohort_demographic_tables: service_sql.COHORT_DEMOGRAPHIC_TABLES,
    disability.survey_difficulty_levels: disability_sql.SURVEY_DIFFICULTY_LEVELS,
    disability.support_need_levels: disability_sql.SUPPORT_NEED_LEVELS,
    disability.aged_care_levels: disability_sql.AGED_CARE_LEVELS,
    disability.disability_records: disability_sql.DISABILITY_RECORDS,
    disability.disability_latest_record: disability_sql.DISABILITY_LATEST_RECORD,
    disability.disability_spells_build: disability_sql.DISABILITY_SPELLS,
    disability.disability_spells_condensed: disability_sql.DISABILITY_SPELLS_CONDENSED,
    disability.disability_spells_merge: disability_sql.DISABILITY_SPELL_CHANGES,
    disability.disability_by_quarter: disability_sql.DISABILITY_BY_QUARTER,
    disability.disability_transitions: disability_sql.DISABILITY_TRANSITIONS,
    quals.qualification_awards: quals_sql.QUALIFICATION_AWARDS,
    quals.highest_qualification_spells: quals_sql.HIGHEST_QUALIFICATION_SPELLS,
    quals.qualification_quarter_spells: quals_sql.QUALIFICATION_QUARTER_SPELLS,
    quals.qualification_provider_entities: quals_sql.QUALIFICATION_PROVIDER_ENTITIES,
    quals.qualification_master_update: quals_sql.MASTER_WITH_BANDS,
    quals.census_award_proxy_dates: quals_sql.CENSUS_AWARD_PROXY_DATES,
    quals.awards_by_year: quals_sql.AWARDS_BY_YEAR,
    quals.qualification_over_service: quals_sql.QUALIFICATION_OVER_SERVICE,
    roll.roll_profile: roll_sql.ROLL_PROFILE,
    roll.roll_duplicate_rows: roll_sql.ROLL_DUPLICATE_ROWS,
    roll.roll_conflicting_ids: roll_sql.ROLL_CONFLICTING_IDS,
    roll.roll_crosswalk_agreement: roll_sql.ROLL_CROSSWALK_AGREEMENT,
    roll.roll_link_checks: roll_sql.ROLL_LINK_CHECKS,
    roll.roll_link_summary: roll_sql.ROLL_LINK_SUMMARY,
    roll.roll_linkage_build: roll_sql.ROLL_LINKS,
    roll.roll_disagreement_resolution: roll_sql.ROLL_DISAGREEMENT_RESOLUTION,
    roll.roll_cohort_flags: roll_sql.ROLL_COHORT_FLAGS,
    roll.roll_summary_report: roll_sql.ROLL_SUMMARY_TABLES,
    roll.roll_recall_by_source: roll_sql.ROLL_RECALL_BY_SOURCE,
    roll.roll_recall_by_threshold: roll_sql.ROLL_RECALL_BY_THRESHOLD,
    occupations.occupation_text_audit: occupations_sql.OCCUPATION_TEXT_AUDIT,
    occupations.occupation_text_worklist: occupations_sql.OCCUPATION_TEXT_WORKLIST,
    occupations.approx_frequent_occupation_texts: occupations_sql.FREQUENT_OCCUPATION_TEXTS,
    border.border_group_companions: border_sql.BORDER_GROUP_COMPANIONS,
    outcomes.disability_cohort_comparison: outcomes_sql.DISABILITY_COHORT_COMPARISON,
    outcomes.qualification_cohort_comparison: outcomes_sql.QUALIFICATION_COHORT_COMPARISON,
    outcomes.master_table_assembly: outcomes_sql.ANALYSIS_TABLE,
    outcomes.master_table_summary: outcomes_sql.MASTER_TABLE_SUMMARY,
    outcomes.annual_outcomes_build: outcomes_sql.ANNUAL_OUTCOMES,
    outcomes.outcomes_by_disability_level: outcomes_sql.OUTCOMES_BY_DISABILITY_LEVEL,
    outcomes.time_to_civilian_job: outcomes_sql.MONTHS_TO_CIVILIAN_JOB,
    outcomes.cohort_mortality_comparison: outcomes_sql.MORTALITY_COMPARISON,
    outcomes.time_at_risk_build: outcomes_sql.TIME_AT_RISK,
    outcomes.earnings_after_service: outcomes_sql.EARNINGS_AFTER_SERVICE,
    refresh.project_views_publish: refresh_sql.VIEW_CONTENTS,
    coverage.source_validation_report: coverage_sql.SOURCE_VALIDATION_REPORT,
}
