"""Column expressions for dirty codes, dates and flags. None of them raises on bad data."""
