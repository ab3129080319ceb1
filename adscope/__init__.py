"""Connected-TV ad measurement on Spark.

The package turns raw device, delivery, session, sales and job-log tables
into measurement results: the measurable-device universe, campaign metadata,
app usage, reach, frequency and conversion lift, data-quality reports and
job-failure alerts.  Everything is expressed with the DataFrame API so that
Catalyst plans it and executors run it; Python runs on executors only where
a job must call out over HTTP.

Layout:

* ``adscope.sources``   declared schemas, table readers, the CSV loader
* ``adscope.functions`` column expressions shared by the operators
* ``adscope.operators`` DataFrame -> DataFrame operators
* ``adscope.plans``     jobs that read tables, run operators and write tables
* ``adscope.streaming`` Structured Streaming versions of the incremental jobs
"""

from adscope.session import shared_dir, table_path, ensure_utc

__all__ = ["shared_dir", "table_path", "ensure_utc"]
