"""Text corpus preprocessing for language model training.

================== ==========================================================================================
``site_templates`` Main-content extraction from web pages by removing site-wide boilerplate
``licenses``       Detection of licence notices and licence texts
``toxicity``       Toxicity classifier trained not to flag text merely for mentioning an identity group
``exact_dedup``    Exact document deduplication
``near_dedup``     Near-duplicate document detection with SimHash
``line_dedup``     Deduplication of line spans that occur earlier in the corpus
``language_model`` Text likelihood scoring with a neural language model of the corpus
``sentence_piece`` SentencePiece encoding and decoding
``packing``        Packing of whole documents into fixed-capacity token sequences
``top_k``          Top-k maximum inner product search
================== ==========================================================================================

Each operator reads only the specified columns, by exact name, so other columns cannot cause name collisions. Null text
is treated as empty, text is never truncated, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with tasks and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
