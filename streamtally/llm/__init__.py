"""Training-data preparation: tokens, packing, language, quality, toxicity, duplicates.

Each module holds one operator over a DataFrame of documents, vectors or
pages.  Texts are handled whole and row by row or in Arrow batches; whatever
has to meet (counts, copies, links) meets through Spark's shuffles.

* ``token_counts``     tokens of whole texts, long ones in resynchronised chunks
* ``bpe``              byte-pair tokenization as an automaton: encode and decode
* ``packing``          concatenate token streams and cut fixed windows
* ``language``         letter n-gram hypervectors against language prototypes
* ``rules``            decision lists over text statistics, as SQL conditions
* ``quality``          random-indexing word vectors and a small calibrated network
* ``toxicity``         positive-unlabelled learning on word features
* ``main_text``        the best-scoring run of words and tags of a web page
* ``vector_links``     near-duplicate vectors by p-stable hashing
* ``shingle_links``    near-duplicate texts by word shingles
* ``hard_negatives``   close vectors of other labels, through zone maps over ordered blocks
* ``url_filter``       url rules, and character models where none fits
* ``filter_audit``     what each filter removes in every order
* ``jobs``             ready-made jobs ``f(spark, folder)`` over a folder of tables

Shared helpers: ``texts`` (Arrow text batches), ``components`` (connected
components), ``sampling`` (bounded samples of labelled rows).
"""
