"""CLI entry point for ``python -m txnscore`` and ``spark-submit``."""

from txnscore.cli import main

main()
