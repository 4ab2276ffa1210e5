"""Entry point for ``python -m spyhop`` and ``spark-submit``."""

from spyhop.cli import main

if __name__ == "__main__":
    main()
