"""Reusable DataFrame operators that keep hot keys from landing in one task."""

from plantwatch.operators.ranking import global_positions, rank_within
from plantwatch.operators.sequence import gap_sessions, previous_distinct, running_count

__all__ = ["gap_sessions", "global_positions", "previous_distinct", "rank_within", "running_count"]
