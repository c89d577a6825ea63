"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents (``doc_id``, ``text`` and metadata), embeddings
or chat turns; ``jobs`` applies them to a folder of tables:

* ``language``        -- language of a text: family first, then linear SVMs within the family.
* ``near_duplicates`` -- near-duplicate groups by a chosen-path similarity join on word shingles.
* ``quality``         -- quality score from attention over the passages of a document.
* ``neighbours``      -- nearest vectors through a hierarchical k-means tree.
* ``secrets``         -- credentials in texts, told from copied examples by how many owners hold them.
* ``token_counts``    -- unigram token counts without building the tokens.
* ``packing``         -- training sequences filled by length patterns.
* ``chat``            -- chat turns to one marked-up string and back.
* ``sharding``        -- shards cut along a Hilbert curve over the metadata.
* ``contamination``   -- benchmark questions in documents, also with changed numbers, names or units.
* ``merkle``          -- a root digest over all rows and a proof for each.
* ``toxicity``        -- toxicity by a weighted lexicon, matched through disguised spellings.
* ``spelling``        -- spelling variants of words, grouped by their most frequent form.

Intermediate tables are written under ``spark.checkpoint.dir`` (see ``workspace``).
"""
