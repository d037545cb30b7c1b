"""carelens: claims and revenue-cycle analytics on Spark.

The library turns raw Medicare-style claim-line, prescription and
beneficiary extracts into claim-grain tables, financial and clinical
reports, revenue-cycle measures, anomaly scores and appeal requests.
Every operator is a function from DataFrames to a DataFrame, so the work
runs as ordinary Spark plans that Catalyst optimises and AQE adapts.

Layout:

* ``functions``  - column expressions: null tokens, money, dates, rounding, measures.
* ``sources``    - readers and writers: raw tables, delimited extracts, published views.
* ``operators``  - cleaning, claim collapse, unions, reports, joins, features, anomaly model.
* ``plans``      - runnable jobs: load the raw tables from a folder and run an operator.
* ``streaming``  - incremental and streaming ingestion of claim lines and drug events.
"""

__version__ = "0.1.0"
