"""Operators that turn web crawl data into training data for language models.

Nothing else in the library depends on this subpackage. All operators treat null text as an empty
string and decode invalid UTF-8 bytes as replacement characters. They process text of any length without
truncation, return an empty result for empty input, and are unaffected by extra columns of any name.
"""

from pyspark import cloudpickle

import tarmac

# Pickle task code by value, so executors need the third-party dependencies but not tarmac itself.
cloudpickle.register_pickle_by_value(tarmac)
