"""Models trained on the index.

Models have a row per word, and the vocabulary grows with the corpus. They are therefore kept as
distributed tables and joined to the postings, never loaded in full on a single machine. The
exception is the segmenter, which has a fixed-size vocabulary.
"""
