"""basketcast: session-based recommendation on Spark.

From shopping-session logs (clicks, cart additions, orders) the library builds item popularity and
co-visitation matrices, retrieves candidate items per session, derives ranking features and labels,
trains one boosted-tree ranker per event type and exports each session's top recommendations.
It also lands and aggregates a live event feed with Structured Streaming.

Every job is a plain DataFrame composition; see ``basketcast.plans`` for the runnable jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
