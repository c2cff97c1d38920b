"""eventpipe: composable PySpark operators and jobs for keyed event feeds.

The library turns archives of message-topic records (JSON payloads with a
partition, an offset and an arrival time) into analytics: invoice flattening,
loyalty rewards, event-time windows with watermarks, stream enrichment,
interval joins, sessions, sketches and small models.  Every operator takes
and returns Spark DataFrames, so the same code runs on batch tables and on
Structured Streaming inputs.
"""

__version__ = "0.1.0"

try:
    # Functions that run inside Python workers (Arrow-batch codecs, pandas
    # steps) are shipped with the job, so executors need not have the
    # package installed.
    import sys as _sys

    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError):
    pass
