"""Entry point for `python -m affinery` and for spark-submit."""

from affinery.cli import main

if __name__ == "__main__":
    main()
