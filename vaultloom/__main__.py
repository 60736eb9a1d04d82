"""Entry point for ``python -m vaultloom`` and for ``spark-submit``."""

from vaultloom.cli import main

main()
