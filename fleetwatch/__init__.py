"""fleetwatch: anomaly detection over the system metrics of a server fleet, on Spark.

Agents on each server report CPU, memory, load, socket and process samples.
fleetwatch discovers the day's production hosts, cleans and aligns their
series by minute, fits a standard scaler and an isolation forest for every
host and metric set plus a joint model per host, and scores new samples in
batch or with Structured Streaming.  Every step is a DataFrame
transformation keyed by host, so a whole fleet runs as one plan.
"""

__version__ = "0.1.0"
