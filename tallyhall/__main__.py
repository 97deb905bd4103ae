"""Entry point for `python -m tallyhall` and for `spark-submit`."""

from tallyhall.cli import main

if __name__ == "__main__":
    main()
