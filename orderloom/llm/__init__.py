"""Text preprocessing for LLM training: extraction, filtering, deduplication and tokenization.

No other package in the library imports this one, and it is the only one to run Python on executors.
"""
