"""Structured Streaming jobs. Each resumes after a restart without data loss or duplicates."""

from tabgrove.streaming.deliveries import DeliveryProfile
from tabgrove.streaming.feed import (
    FeedCleaner,
    FeedProfile,
    FeedScorer,
    TicketRateTracker,
)
from tabgrove.streaming.ingest import LineIngest
from tabgrove.streaming.job import StreamJob, file_stream
from tabgrove.streaming.votes import VoteCombiner

__all__ = [
    "DeliveryProfile",
    "FeedCleaner",
    "FeedProfile",
    "FeedScorer",
    "LineIngest",
    "StreamJob",
    "TicketRateTracker",
    "VoteCombiner",
    "file_stream",
]
