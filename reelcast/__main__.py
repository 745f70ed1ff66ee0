"""Entry point for ``spark-submit`` and ``python -m reelcast``."""

from reelcast.cli import main

if __name__ == "__main__":
    main()
