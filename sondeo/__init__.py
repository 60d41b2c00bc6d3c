"""sondeo: Spark jobs for survey data quality and reporting, and for
publishing a Markdown notes vault.

Python code that runs inside tasks (pandas UDFs, ``mapInPandas``) is pickled
by value, so executors need only PySpark, pandas and PyArrow; shipping the
package with ``--py-files`` works as well.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
