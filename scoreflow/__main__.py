"""CLI entry point for ``python -m scoreflow`` and ``spark-submit``."""

from scoreflow.cli import main

if __name__ == "__main__":
    main()
