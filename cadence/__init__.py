"""cadence: a Spark engine that turns music-streaming activity logs and a song
catalog into checked star schemas, and answers analytical questions over them."""

__version__ = "0.1.0"
