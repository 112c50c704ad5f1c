"""Package entry point. Run ``python -m ledgerfold`` or pass this file to ``spark-submit``."""

from ledgerfold.cli import main

if __name__ == "__main__":
    main()
