"""Entry point for ``python -m gradeloom`` and ``spark-submit``."""

from gradeloom.cli import main

raise SystemExit(main())
