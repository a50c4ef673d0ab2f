"""Cross-domain outcomes: the analysis table and comparisons of former members with everyone else."""
