"""CLI for the corpus entry points: ``python -m lendscope.llm --help``."""

from lendscope.cli import main
from lendscope.llm import queries

if __name__ == "__main__":
    main(areas=[queries])
