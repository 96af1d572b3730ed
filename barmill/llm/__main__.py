"""Entry point for ``python -m barmill.llm`` and ``spark-submit``."""

from barmill.llm.cli import main

main()
