"""Entry point for ``python -m dockside`` and ``spark-submit``."""

from dockside.cli import main

if __name__ == "__main__":
    main()
