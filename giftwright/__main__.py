"""Entry point for ``python -m giftwright`` and ``spark-submit``."""

from giftwright.cli import main

if __name__ == "__main__":
    main()
