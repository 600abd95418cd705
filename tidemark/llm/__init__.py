"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operation on a table of documents, pages or conversations, and at its
end a ready-made job `(spark, folder) -> DataFrame` with production settings. `stages` holds
the forms that take and return whole documents, for use in a pipeline.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

# Functions of these modules run inside Python tasks; pickle them by value so that workers need
# not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
