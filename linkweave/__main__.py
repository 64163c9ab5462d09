"""Entry point for ``python -m linkweave`` and ``spark-submit``."""

from linkweave.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
