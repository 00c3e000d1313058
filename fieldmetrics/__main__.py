"""CLI entry point for ``python -m fieldmetrics`` and ``spark-submit``."""

from fieldmetrics.cli import main

if __name__ == "__main__":
    main()
