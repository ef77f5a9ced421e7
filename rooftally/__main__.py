"""Entry point for ``python -m rooftally`` and for ``spark-submit``."""

from rooftally.cli import main

if __name__ == "__main__":
    main()
