"""Operators that prepare text corpora for training language models.

Documents are DataFrames with an integer `doc_id` and a `text` column. Null text is always treated
as an empty string. Columns added by an operator overwrite input columns of the same name.
Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the library does not need to be installed on the workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
