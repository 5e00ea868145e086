"""Entry point for `python -m tierflow` and for spark-submit."""

from tierflow.cli import main

if __name__ == "__main__":
    main()
