"""Entry point for `python -m cinelake` and for `spark-submit`."""

from cinelake.cli import main

if __name__ == "__main__":
    main()
