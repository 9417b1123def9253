"""loanbook: loan-portfolio analytics on Spark.

The package turns raw borrower, facility and payment-snapshot feeds into
validated tables, delinquency features, model scores and portfolio reports.
Every operator is a function from DataFrames to DataFrames built on Spark's
public DataFrame API, so Catalyst plans and distributes the work:

* ``sources``   - declared schemas, table and CSV readers, sinks, streams
* ``functions`` - Column-level measures (buckets, ratios, vintage, labels)
  and permissive CSV field parsers
* ``operators`` - deduplication, validation, history windows, reports,
  metrics and models
* ``plans``     - end-to-end jobs that read inputs and write outputs
* ``streaming`` - Structured Streaming versions of the arrival monitors
"""

__version__ = "0.1.0"
