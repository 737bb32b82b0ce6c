"""Spark jobs for activations of personal safety devices.

Listing pages published by monitoring sites are parsed into raw activation
records, enriched with ids, calendar fields, regions and labels, and served as
photo cards and analytical reports.  Every stage is a ``DataFrame -> DataFrame``
transform; only the sinks write anything.
"""

__version__ = "0.1.0"


def _ship_by_value():
    # Python code that runs inside tasks (the page parser, Arrow-batched name
    # normalisation) is sent with the task, so executors need no installed copy.
    import sys
    try:
        from pyspark import cloudpickle
        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except (ImportError, AttributeError, ValueError):
        pass


_ship_by_value()
