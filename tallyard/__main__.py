"""Entry point for ``python -m tallyard``."""

from tallyard.cli import main

if __name__ == "__main__":
    main()
