"""tarmac: flight-delay and weather analytics on Apache Spark.

Raw flight, station and live message feeds are typed into keyed tables and
turned into delay and weather indicators with DataFrame transformations, so
the same code serves history loads, streams and tests.
"""

__version__ = "0.1.0"
