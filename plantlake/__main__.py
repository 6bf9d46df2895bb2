"""CLI entry point for ``python -m plantlake`` and ``spark-submit``."""

from plantlake.cli import main

if __name__ == "__main__":
    main()
