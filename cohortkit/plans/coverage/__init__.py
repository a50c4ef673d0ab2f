"""Data quality and coverage checks to run on a release before it is used."""
