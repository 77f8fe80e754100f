"""Entry point for ``python -m flightlens`` and for spark-submit."""

from flightlens.cli import main

if __name__ == "__main__":
    main()
