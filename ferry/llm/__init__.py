"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents or vectors, and beside it the job that applies the
operator to a folder's ``documents`` or ``embeddings`` table:

* ``language_id``     - Kneser-Ney character models, one per language, with calibrated rejection
* ``exact_dedup``     - equal texts, found by content hash and confirmed by their bytes
* ``line_dedup``      - lines that many documents share, as per-document keep bitmaps
* ``simhash``         - near copies by SimHash, found through covering bit masks
* ``passage_dedup``   - near-duplicate passages from compact windows of token min-hashes
* ``repeat_index``    - long repeated byte strings, from run-compressed Burrows-Wheeler indexes
* ``quality_rules``   - rule cutoffs with a proven limit on wrongly rejected documents
* ``packing``         - documents packed into fixed-length token sequences
* ``token_counts``    - token counts that follow edits without encoding a document again
* ``pieces``          - SentencePiece encoding and decoding of documents of any length
* ``hard_negatives``  - rows of other labels that score nearly as high as an anchor's positives
* ``whitening``       - embeddings on their principal components, scaled to variance 1
* ``neighbours``      - approximate nearest neighbours through random projections and a kd-tree

Nothing else in the library imports this package.
"""
