"""Entry point for ``python -m neolake`` and for ``spark-submit``."""

from neolake.cli import main

if __name__ == "__main__":
    main()
