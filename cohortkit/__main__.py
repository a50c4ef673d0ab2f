"""Entry point for ``python -m cohortkit`` and ``spark-submit``."""

from cohortkit.cli import main

if __name__ == "__main__":
    main()
