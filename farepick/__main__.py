"""Entry point for ``python -m farepick``."""

from farepick.cli import main

if __name__ == "__main__":
    main()
