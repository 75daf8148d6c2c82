"""Operators that prepare a text corpus for training language models.

Documents are rows with a ``doc_id`` and a ``text``. Unless an operator states otherwise, each row
is a separate document even if its ID is null or duplicated, null text is treated as empty, text is
not truncated, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Serialize this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
