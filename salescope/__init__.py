"""salescope: sales analytics and purchase-propensity modelling on Spark.

The package is a set of plain ``DataFrame -> DataFrame`` functions plus MLlib
pipelines:

* ``functions``  - column expressions (ratios, bands, month parsing, scores)
* ``sources``    - table loaders, workbook ingest, manifest audit, CSV export,
                   model and run-table storage
* ``operators``  - cleaning, joins, reports, purchase history, features,
                   profiling, evaluation and models
* ``plans``      - end-to-end jobs that read a data folder and run operators
* ``streaming``  - incremental ingest and live KPIs with Structured Streaming
"""

__version__ = "0.1.0"
