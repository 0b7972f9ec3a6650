"""fleetlake: Spark-native pipelines for vehicle-telematics and home-sensor feeds.

Subpackages:

* ``functions`` - column expressions (identifier cleaning, feed time parsing, ratings).
* ``operators`` - generic relational building blocks (windows, joins, aggregates,
  set operations, table updates, quality checks).
* ``sources``   - readers and writers (delimited, JSON, archives, message topics, JDBC).
* ``plans``     - the domain jobs: harmonization, device timelines, enrollment,
  scoring, reconciliation and reports.
* ``streaming`` - micro-batch wrappers around the same jobs.
"""

__version__ = "0.1.0"
