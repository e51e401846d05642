"""CLI entry point for ``python -m churnspark`` and ``spark-submit``."""

from churnspark.cli import main

if __name__ == "__main__":
    main()
