"""dealscope: deal-pipeline analytics and outcome prediction on Spark.

The package turns a table of periodic deal reviews into cleaned history, labels
(did the deal close, which business areas closed, did it close in the forecast
quarter), model features, two chained gradient-boosted classifiers and their
evaluation.  Every step is a DataFrame-to-DataFrame function built from Spark
SQL expressions, joins, aggregations and windows, so the same code runs on a
laptop and on a cluster.

Layout:

* ``functions``  column expressions (labels, text flags, dates, parsing)
* ``operators``  DataFrame operators (history, labels, encoders, split, metrics, reports, records)
* ``sources``    typed scans of the review tables, the raw export parser and sinks
* ``models``     feature assembly, manifests, training, persistence and scoring
* ``plans``      end-to-end jobs that take ``(spark, data_dir)`` and return a DataFrame
* ``streaming``  Structured Streaming versions of ingest, labelling and scoring
"""

__version__ = "0.2.1"
