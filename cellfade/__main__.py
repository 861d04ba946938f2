"""CLI entry point for ``python -m cellfade`` and ``spark-submit``."""

from cellfade.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
