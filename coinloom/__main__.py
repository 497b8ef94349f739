"""Entry point for ``python -m coinloom`` and application file for ``spark-submit``."""

from coinloom.cli import main

if __name__ == "__main__":
    main()
