"""Entry point for ``python -m tallyrank`` and for ``spark-submit``."""

from tallyrank.cli import main

if __name__ == "__main__":
    main()
