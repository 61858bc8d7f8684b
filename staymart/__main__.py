"""Entry point for ``python -m staymart`` and for ``spark-submit``."""

from staymart.cli import main

if __name__ == "__main__":
    main()
