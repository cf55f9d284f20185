"""Entry point for ``python -m deskmill`` and ``spark-submit``."""

from deskmill.cli import main

if __name__ == "__main__":
    main()
