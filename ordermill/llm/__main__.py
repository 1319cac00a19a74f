"""Entry point for running a corpus operator with ``python -m ordermill.llm`` or spark-submit."""

from ordermill.llm.cli import main

if __name__ == "__main__":
    main()
