"""starmart: a Spark-native warehouse for music-streaming activity.

It loads JSON activity logs and song metadata into typed staging tables,
builds a star schema (a song-play fact with user, song, artist and time
dimensions) and answers questions about listening activity, all as
DataFrame-in / DataFrame-out functions that Catalyst plans and runs.
"""

__version__ = "0.1.0"
