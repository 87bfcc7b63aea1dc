"""tidewatch: flow-threat detection analytics as Spark jobs.

Sub-packages: ``sources`` (table readers, settings and request parsing),
``functions`` (column expressions), ``operators`` (DataFrame-to-DataFrame
building blocks), ``plans`` (the jobs, one function per job taking a session
and a data folder) and ``streaming`` (Structured Streaming versions of the
scoring, alerting and console jobs).
"""
