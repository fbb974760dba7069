"""Entry point for ``python -m quaybook`` and ``spark-submit``."""

from quaybook.cli import main

if __name__ == "__main__":
    main()
