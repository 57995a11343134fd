"""Entry point for ``python -m tiltbook`` and for ``spark-submit``."""

from tiltbook.cli import main

if __name__ == "__main__":
    main()
