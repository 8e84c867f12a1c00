"""carewatch: sensor alarms on Spark.

Turns IoT uplink messages into two kinds of alarms, over stored tables and
live streams:

* geofence alarms: a monitored person's card entered or left a residential
  block, judged per card and block with late messages ignored and rapid
  back-and-forth readings collapsed per arrival batch;
* inactivity alarms: a household's door-contact and motion sensors have shown
  no activity for longer than a timeout.

Sub-packages:

* ``functions``: column expressions (strict JSON decoding, registry text
  splitting, device-time validation, arrival buckets).
* ``sources``: table and stream readers, Kafka options, alarm sinks.
* ``operators``: DataFrame-to-DataFrame steps of both jobs and their reports.
* ``plans``: whole jobs over a folder of tables, one function per report.
* ``streaming``: the stateful streaming forms of both jobs.
"""

from carewatch.session import configure, build_session

__all__ = ["configure", "build_session"]
