"""Entry point for ``python -m signupsieve`` and for ``spark-submit``."""

from signupsieve.cli import main

main()
