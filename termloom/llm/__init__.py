"""Training data preparation for language models.

| Module | Description |
| --- | --- |
| ``main_text`` | Extracts the main content from web pages |
| ``language`` | Detects the language of web pages |
| ``quality`` | Scores documents with a classifier trained on labels |
| ``toxicity`` | Scores documents and finds their toxic sentences, using a model trained on document labels |
| ``jaccard_join`` | Finds and removes near duplicates |
| ``decontamination`` | Finds and removes documents that overlap a benchmark |
| ``token_counts`` | Counts tokens using a byte-level BPE vocabulary |
| ``cross_tokenizer`` | Aligns the tokens of two tokenizers |
| ``mixing`` | Downsamples and upsamples documents to match target source weights |
| ``sharding`` | Splits a corpus into contiguous shards of equal size |
| ``token_files`` | Writes and reads compressed token ids |
| ``vector_search`` | Runs exact maximum inner product search |
| ``whitening`` | Decorrelates embeddings and scales them to unit variance |

Spark partitions, shuffles and joins the rows; inside a task the operators process Arrow batches with NumPy.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
