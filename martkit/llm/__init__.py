"""Operators that prepare text for training language models.

Each module holds one operator: conversation formatting, quality rules, HTML extraction,
token files, decontamination, sharding, near-duplicate removal, BPE coding, line
de-duplication, quality and toxicity scores, hard negatives and importance resampling.
``jobs`` runs them over stored tables.

Code of this package that runs in Python workers travels with the task, so workers need
no installed copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
