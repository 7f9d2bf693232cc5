"""Structured Streaming jobs that process incoming listings and review decisions.

Listings can arrive months late and decisions can arrive before their listings. None may be dropped,
so no job sets a watermark. Unbounded state is kept in stored tables instead of the executors' state
store, and each write is labelled with its micro-batch ID, which makes replays idempotent.
"""

from forecourt.streaming.deadlines import ReviewDeadlines
from forecourt.streaming.episodes import RepostEpisodes
from forecourt.streaming.inventory import InventoryFromDecisions, InventoryFromListings
from forecourt.streaming.listings import (
    DailyQualityMonitor,
    ListingDeduplicator,
    ListingRouter,
)

JOBS = {
    "route_listings": ListingRouter,
    "dedupe_listings": ListingDeduplicator,
    "daily_quality": DailyQualityMonitor,
    "repost_episodes": RepostEpisodes,
    "consumer_inventory": InventoryFromListings,
    "review_decisions": InventoryFromDecisions,
    "review_deadlines": ReviewDeadlines,
}
