"""CLI entry point for ``python -m pulseward`` and ``spark-submit``."""

from pulseward.cli import main

if __name__ == "__main__":
    main()
