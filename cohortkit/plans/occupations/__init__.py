"""Manual coding of free-text occupations: the lookup table, worklists and suggested matches."""
