"""Operators for preparing language-model training text at scale.

Each module holds one operator over a table of documents or pages; the
modules named ``queries`` and ``corpus_pipeline`` apply them to a folder of
tables.
"""

from vigilmap.session import ship_with_tasks

ship_with_tasks(__name__)
