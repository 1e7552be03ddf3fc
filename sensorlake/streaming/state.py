"""Per-event-id state that outlives micro-batches: the first valid reading of every event id.

Spark's streaming deduplication remembers the ids of earlier micro-batches, but inside one it keeps
whichever copy it meets first, which is not necessarily the one that arrived first.  So the copies in
a micro-batch are first reduced to the earliest.  That works on groups of many ids, column by column;
the state, one entry per id, stays in Spark's own checkpointed store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUPS = 512


def _earliest_per_id():
    """The function that reduces a group, built here so that Spark ships it by value: executors need pyarrow, not this package."""

    def earliest(rows):
        import numpy as np

        rows = rows.sort_by("arrival_seq")
        places = rows.select(["event_id"]).append_column("place", [np.arange(rows.num_rows)])
        return rows.take(places.group_by("event_id").aggregate([("place", "min")])["place_min"])

    return earliest


def first_valid_rows(valid: DataFrame) -> DataFrame:
    """Keep each event id's earliest-arriving valid row, emitted once, never replaced.

    A row is emitted in the micro-batch where its id first shows up valid; later copies
    of an emitted id are dropped however they differ.
    """
    group = F.pmod(F.xxhash64("event_id"), F.lit(GROUPS))
    return valid.groupBy(group).applyInArrow(_earliest_per_id(), valid.schema).dropDuplicates(["event_id"])
