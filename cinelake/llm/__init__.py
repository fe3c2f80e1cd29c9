"""Operators that turn a web crawl into training data for language models.

They take a DataFrame of documents with an integer `doc_id` and a `text`, or of web pages with a
`page_id`, a `url` and an `html`. Unless documented otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Each input row produces one output row, even if its id is null or the row is a duplicate.
- Empty input produces an empty result with the usual schema.
- Extra columns are passed through, unless overwritten by an output column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle these modules by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
