"""Mappings from each source's answers to limitation levels: 0 (none), 1 (low) and 2 (high)."""

from datetime import date

MEASURES = ("hearing", "seeing", "walking", "remembering", "washing", "communication")
LEVEL_COLUMNS = tuple(f"dv_{measure}" for measure in MEASURES)
ANY_LEVEL_COLUMN = "any_functional_disability"
HIGH_LEVEL = 2

# 0 = no difficulty; 1 = some difficulty; 2 = a lot of difficulty or cannot do at all.
CENSUS_ANSWERS = {0: [1], 1: [2], 2: [3, 4]}
SURVEY_ANSWERS = {0: ["11"], 1: ["12"], 2: ["13", "14"]}

# The event date assigned to census answers, and the ages at which the questions are not asked.
CENSUS_OBSERVATION_DATE = date(2018, 3, 5)
UNDER_FIVE_AGE_CODES = ("000", "001", "002", "003", "004")

# Support need codes that indicate a high limitation. Without one, the level is unknown, not 0.
SUPPORT_NEEDS = {
    "hearing": (1003, 1004),
    "seeing": (1001, 1002),
    "walking": (1101, 1102, 1103, 1111),
    "remembering": (1201, 1202, 1203, 1208, 1299),
    "washing": (1402, 1403, 1404, 1405),
    "communication": (1005, 1006, 1801, 1803),
}

# Aged-care assessment scales, and the items that make up each measure.
AGED_CARE_SCALES = {
    "impairment": {0: [0], 1: [1], 2: [2, 3, 4]},
    "assistance": {0: [0], 1: [1], 2: [2, 3, 4, 5, 6]},
    "memory": {0: [0], 2: [1]},
    "distraction": {0: [0], 1: [1], 2: [2]},
    "communication": {0: [0], 1: [1, 2], 2: [3, 4, 5, 6, 7, 8]},
}
AGED_CARE_ITEMS = {
    "hearing": {"hearing": "impairment"},
    "seeing": {"vision": "impairment"},
    "walking": {
        "walking": "assistance",
        "stairs_perform": "assistance",
        "stairs_capacity": "assistance",
    },
    "remembering": {
        "mem_short": "memory",
        "mem_procedural": "memory",
        "mem_situational": "memory",
        "mem_long": "memory",
        "mem_intellect": "memory",
        "distracted": "distraction",
    },
    "washing": {"bathing": "assistance"},
    "communication": {"comm_scale": "communication"},
}

# Contact assessments are short screenings and are excluded.
CONTACT_ASSESSMENT = "CA"
