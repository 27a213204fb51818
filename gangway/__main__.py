"""Entry point. Run ``python -m gangway``, or pass this file to ``spark-submit``."""

from gangway.cli import main

if __name__ == "__main__":
    main()
