"""Entry point for ``python -m itemlens`` and ``spark-submit itemlens/__main__.py``."""

from itemlens.cli import main

main()
