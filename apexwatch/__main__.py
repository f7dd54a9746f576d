"""Entry point for ``python -m apexwatch`` and ``spark-submit``."""

from apexwatch.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
