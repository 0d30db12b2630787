"""Preparation of training text for language models, as Spark jobs.

Every operator takes DataFrames with a ``doc_id``/``text``/``source`` (or
``page_id``/``url``/``html``) layout, processes whole texts of all rows, and
keeps its state in DataFrames, so it scales with the cluster.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with the job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
