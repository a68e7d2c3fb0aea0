"""gamepulse: incremental refinement of game-activity snapshots on Apache Spark.

Raw captures of a player-count API, a store catalog, a review service and a
game-metadata service are flattened, landed, loaded into bronze, cleaned into
silver and shaped into a gold star schema with hourly trends and daily
summaries, with type 2 history and data-quality checks along the way.
"""

__version__ = "0.1.0"
