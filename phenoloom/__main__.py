"""CLI entry point for ``python -m phenoloom`` and ``spark-submit``."""

from phenoloom.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
