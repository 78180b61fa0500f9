"""Preparation of text corpora for language-model training.

Each module is one operation over a table of documents or vectors; all of
them take and return DataFrames and run as Spark jobs:

* ``quality``      - rule cascade ordered by rejections per cost
* ``lengths``      - exact histogram of encoded lengths
* ``secrets``      - credentials by pattern and by character statistics
* ``pseudonyms``   - format-preserving pseudonyms for personal data
* ``token_files``  - token ids in compressed, searchable shard files
* ``languages``    - language identification with error-correcting codes
* ``mixing``       - documents drawn to target source weights
* ``top_vectors``  - exact nearest vectors by inner product
* ``pieces``       - SentencePiece encoding and decoding
* ``near_copies``  - groups of documents with nearly the same shingles
* ``fingerprints`` - hashes of the terms that tell documents apart
* ``token_links``  - tokens of two tokenizers that cover the same text
* ``manifest``     - a hash tree over all documents, with a proof for each

The functions that run in Python workers are sent to them with the job, so the
package need not be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
