"""CLI entry point for ``python -m cohortlift`` and ``spark-submit``."""

from cohortlift.cli import main

main()
