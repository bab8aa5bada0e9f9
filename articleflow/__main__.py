"""CLI entry point: ``python -m articleflow --help``. This file can also be passed to ``spark-submit``."""

from articleflow.cli.main import main

if __name__ == "__main__":
    main()
