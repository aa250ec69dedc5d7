"""Operators that prepare text for language-model training.

Each module holds one operator over a table of documents, web pages or
conversations; ``jobs`` applies them to a folder of tables.  The rest of the
library does not depend on this package.
"""
