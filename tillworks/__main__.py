"""CLI entry point for ``python -m tillworks`` and ``spark-submit``."""

from tillworks.cli import main

raise SystemExit(main())
