"""routecast: travel-alert rules for train and plane timetables, on Spark.

Four landed feeds (customer requests, train updates, plane updates, departures)
are decoded into typed tables, ordered into one event log per route, and turned
into the alerts a live travel-alert service sends: the earliest-arriving travel
for each request, re-plans on every timetable change, releases of waiting
requests and final departure notices. The same rules run as batch DataFrame
jobs over history and as a stateful Structured Streaming job over live feeds.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
