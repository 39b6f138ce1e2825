"""Run as ``python -m cartulary``, or pass this file to ``spark-submit``."""

from cartulary.cli import main

if __name__ == "__main__":
    main()
