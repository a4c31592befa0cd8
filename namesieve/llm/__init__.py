"""Prepare a text corpus for language model training.

Filtering: ``quality``, ``toxicity``, ``language``, ``licenses``, ``decontamination``.
Deduplication: ``simhash`` (using the ``hamming`` join) and ``repeats`` (using ``prefix_free`` parsing).
Token counting and data mixing: ``token_counts``, ``mixing``. Vector search: ``neighbours`` (using ``kmeans_tree``).
``queries`` runs each of them on a directory of tables.

Document operators take a DataFrame with ``doc_id`` and ``text`` and return one row per input row:
the passthrough columns named in ``keep``, followed by the result columns. A result column replaces a
passthrough column of the same name, and all other input columns are ignored.
"""

import sys

from pyspark import cloudpickle

# Pickle task helpers by value so the library does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
