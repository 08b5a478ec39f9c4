"""CLI entry point for ``python -m lendscope`` and ``spark-submit``."""

from lendscope.cli import main

if __name__ == "__main__":
    main()
