"""Operators that turn a web crawl into training data for language models.

Nothing else in gapscope imports this package. :mod:`gapscope.llm.jobs` applies each operator to a directory of tables.
"""
