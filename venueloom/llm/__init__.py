"""Operators that turn a text corpus into training data for language models.

Documents are rows with an integer `doc_id` and a string `text`. Either may be null or duplicated.
"""

from pyspark import cloudpickle

import venueloom

# Pickle the code by value with each task, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(venueloom)
