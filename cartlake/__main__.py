"""Entry point for ``python -m cartlake`` and ``spark-submit``."""

from cartlake.cli import main

if __name__ == "__main__":
    main()
