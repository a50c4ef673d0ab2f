"""Clean and link an external roll of known former members, and validate the cohort against it."""
