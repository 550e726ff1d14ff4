"""refectory: event rating and billing for door-reader dining data on Spark.

The library turns a raw access-control log, a card-holder table and monthly price
sheets into dining charges and the monthly reports built on them.  Every step is a
DataFrame function; nothing collects fact data to the driver.

Subpackages:

* ``sources``   - table readers, CSV/line parsers, staged storage and report sinks
* ``functions`` - column expressions shared by the operators (text, periods, joins)
* ``operators`` - the billing chain, reports and the analytics built on it
* ``plans``     - multi-step jobs: month close, resume, rebill, log merge
* ``streaming`` - Structured Streaming versions of rating and monitoring
"""

from refectory.rules import BillingRules, DEFAULT_RULES

__all__ = ["BillingRules", "DEFAULT_RULES"]
