"""Entry point for `python -m tillbook.llm` and spark-submit."""

from tillbook.llm.cli import main

main()
