"""Entry point for ``python -m gapscope`` and ``spark-submit``."""

from gapscope.cli import main

if __name__ == "__main__":
    main()
