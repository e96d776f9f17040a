"""CLI entry point. Run with `python -m logkiln` or pass this file to spark-submit."""

from logkiln.cli import main

if __name__ == "__main__":
    main()
