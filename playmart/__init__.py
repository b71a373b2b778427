"""playmart: a Spark-native warehouse load and analytics library for music-listening data.

It stages JSON activity logs and song metadata into typed tables, builds a star schema
(a song-play fact with user, song, artist and time dimensions), audits keys and row
counts, and answers listening questions. All work is expressed with the DataFrame API
and Spark SQL, so Catalyst plans it and the same code runs on a laptop or a cluster.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
