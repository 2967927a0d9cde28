"""Entry point for ``python -m chargesift`` and spark-submit."""

from chargesift.cli import main

if __name__ == "__main__":
    main()
