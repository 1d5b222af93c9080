"""CLI entry point for ``python -m aislewise`` and ``spark-submit``."""

from aislewise.cli import main

if __name__ == "__main__":
    main()
