"""paddock: Spark jobs for sim-racing results and other nested, frequently corrected event data.

Modules:

* ``paddock.sources``    reading landed JSON, landing datasets, history and published tables
* ``paddock.operators``  DataFrame-to-DataFrame steps: reshaping, versioning, ranking, reporting
* ``paddock.functions``  column expressions (keys, buckets, time bounds, JSON)
* ``paddock.plans``      end-to-end jobs over the source tables
* ``paddock.streaming``  incremental versioning of files as they land
"""

__version__ = "0.1.0"
