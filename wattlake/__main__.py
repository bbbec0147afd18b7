"""Entry point for ``python -m wattlake`` and ``spark-submit``."""

from wattlake.cli import main

if __name__ == "__main__":
    main()
