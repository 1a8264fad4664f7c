"""DataFrame-to-DataFrame transformations, independent of input and output paths.

Schemas shared between operators:

==========  ==================================================================
corpus      ``doc, text``: one row per line or per document
tokens      ``doc, word``: one row per occurrence
counts      ``word, freq``
word list   ``word``
postings    ``word, doc, tf``: one row per word and document
index       ``word, segment``, ``docs`` or ``postings``, optional ``word_id``
==========  ==================================================================
"""
