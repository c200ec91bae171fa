"""CLI entry point for ``python -m viewtrail`` and ``spark-submit``."""

from viewtrail.cli import main

main()
