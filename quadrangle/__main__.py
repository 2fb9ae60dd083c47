"""Entry point for ``python -m quadrangle`` and for ``spark-submit``."""

from quadrangle.cli import main

if __name__ == "__main__":
    main()
