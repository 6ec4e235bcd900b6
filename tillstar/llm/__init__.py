"""Jobs that turn a web crawl into training data for language models.

=====================  ==========================================================================
``url_filter``         allow or block pages by site rules and wildcard patterns
``warc``               write pages to WARC archives, and read archives as a table of chunks
``quality``            filter low-quality text by word statistics and similarity to trusted text
``language``           train and apply a language identification model
``toxicity``           learn a toxicity lexicon and match its terms, including misspellings
``exact_dedup``        detect exact duplicate documents in a file stream
``near_dedup``         cluster near-duplicate documents by word n-gram overlap
``bpe``                encode and decode with a byte-level BPE vocabulary
``packing``            pack training sequences with a consistent source mixture
``token_counts``       find document boundaries and lengths in flat token files
=====================  ==========================================================================

Operators take DataFrames and select only the columns they need, usually ``doc_id`` and ``text``,
so other column names cannot conflict. Empty input produces empty output. :mod:`.queries` applies
the operators to the tables in a data directory.
"""
