"""Command-line entry point for the report job: ``python -m tillroll``."""

from tillroll.cli import main

if __name__ == "__main__":
    main()
