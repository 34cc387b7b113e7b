"""CLI entry point for ``python -m lakepost`` and ``spark-submit lakepost/__main__.py``."""

from lakepost.cli import main

if __name__ == "__main__":
    main()
