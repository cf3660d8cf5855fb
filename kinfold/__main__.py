"""Run with `python -m kinfold`, or pass this file to spark-submit."""

from kinfold.cli import main

if __name__ == "__main__":
    main()
