"""Text preprocessing for LLM training: filtering, deduplication, scoring, formatting and tokenization.

Document operators read the `doc_id` and `text` columns and ignore all others. Null text is treated
as empty. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with task closures, so it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
