"""Build the military service cohort from occupation, defence payroll and pension signals."""
