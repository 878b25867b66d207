"""Text corpus preprocessing for language-model training. Each module is one end-to-end job.

``quality``, ``toxicity``, ``url_filter`` and ``language_model`` score and filter documents; ``near_duplicates``,
``repeated_passages`` and ``decontamination`` detect duplicated text; ``personal_data`` redacts PII; ``web_archives``
stores crawled pages; ``packing`` packs tokens into training sequences; ``fingerprints`` and ``manifest`` detect how
much and whether documents have changed; and ``vector_codes`` compresses their embeddings.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
