"""Entry point for `python -m textlens` and `spark-submit`."""

from textlens.cli import main

if __name__ == "__main__":
    main()
