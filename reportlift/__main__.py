"""CLI entry point for ``python -m reportlift`` and ``spark-submit``."""

from reportlift.cli import main

if __name__ == "__main__":
    main()
