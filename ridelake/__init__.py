"""ridelake: ride-booking events as Spark DataFrame jobs.

A log of JSON ride events is replayed into three Parquet layers -- raw text
(bronze), cleaned and deduplicated (silver) and a star schema (gold) -- and is
followed with Structured Streaming to raise cancellation-rate and
fare-per-kilometre alerts.  Every step is a plain ``DataFrame -> DataFrame``
function built from Spark built-ins so Catalyst can prune, push down and
pipeline it.
"""

__version__ = "0.1.0"
