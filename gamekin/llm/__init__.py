"""Prepare a text corpus for language-model training: filter, deduplicate, anonymise, format, pack and archive.

Each module provides one DataFrame-to-DataFrame operator, and ``queries`` applies them to a directory of tables.
The rest of the library does not depend on this package.
"""
