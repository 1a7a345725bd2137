"""Topic and label analytics over web-crawl archives, as PySpark jobs.

Functions that run inside Python workers (the archive file reader and
writer, the heavy-hitter summaries, the large-dictionary labeller, the
staging copier) are shipped to the workers by value with each task, so the
package does not have to be installed on the executors.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
