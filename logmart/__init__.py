"""logmart: a Spark-native clickstream warehouse for web-server access logs.

Raw access-log lines land in batches; logmart parses them, quarantines what
does not fit, enriches every hit with region, device class, site section and
traffic source, loads a day-partitioned star schema, and publishes page-view,
visit and data-quality reports.  Every step is a DataFrame transformation, so
Catalyst plans the whole chain and the work scales with the cluster.
"""

__version__ = "0.1.0"
