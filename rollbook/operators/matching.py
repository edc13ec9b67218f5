"""Join a table of requests to the sessions that match their filters.

Joining on optional filters alone would require a cross join. Instead, each request gets a single
join key (the ``shelf`` column) from the first non-null of its location, program and semester, or a
wildcard key if none is set. Each session is exploded into its four possible join keys, and the
remaining filters are evaluated only on the resulting candidate pairs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.filters import (
    SCOPE_FIELDS,
    FILTER_COLUMNS,
    matches_session_filters,
    filter_column,
)
from rollbook.operators.joins import get_broadcast_threshold, two_sided_salted_join

# The join key packs the scope type into the two lowest bits and the id above them. Ids that differ
# only in the two bits shifted out collide, which adds candidates but never a false match.
SCOPE_JOIN_KEY_EXPRS = (
    *(
        f"shiftleft({field}, 2) + {scope_type}"
        for scope_type, field in enumerate(SCOPE_FIELDS)
    ),
    "3L",
)

# Each request contributes about 100 bytes of ids and dates to the join.
MAX_BROADCAST_REQUESTS = 250_000


def select_request_filters(requests_df: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select each request's id, its filters as ``wanted_<field>`` columns, and ``extra_exprs``."""
    filter_exprs = [f"{field} AS {name}" for field, name in FILTER_COLUMNS.items()]
    return requests_df.selectExpr("message_id", *filter_exprs, *extra_exprs)


def can_broadcast(requests_df: DataFrame, request_count: int | None = None) -> bool:
    """Return whether broadcasting is enabled and the request count is within the limit.

    Counts the requests if ``request_count`` is not provided.
    """
    if get_broadcast_threshold(requests_df.sparkSession) < 0:
        return False
    return (
        requests_df.count() if request_count is None else request_count
    ) <= MAX_BROADCAST_REQUESTS


def match_sessions(
    sessions_df: DataFrame,
    requests_df: DataFrame,
    request_count: int,
    *extra_exprs: str,
) -> DataFrame:
    """Return one row per request and session matching its scope and date filters.

    Rows include the filter columns and ``extra_exprs``. A small batch is broadcast to avoid
    shuffling the sessions. A larger batch uses a shuffle join, salting hot keys on either side.
    """
    filters_df = select_request_filters(
        requests_df,
        *extra_exprs,
        f"coalesce({', '.join(SCOPE_JOIN_KEY_EXPRS)}) AS shelf",
    )
    if request_count <= MAX_BROADCAST_REQUESTS:
        return _join_on_match_keys(
            SCOPE_JOIN_KEY_EXPRS, sessions_df, filters_df, request_count
        )
    # Nearly all requests filter by location. Joining the rest separately avoids shuffling each
    # session once per join key.
    has_location = filter_column("location_id").isNotNull()
    location_matches_df = _join_on_match_keys(
        SCOPE_JOIN_KEY_EXPRS[:1], sessions_df, filters_df.filter(has_location)
    )
    return location_matches_df.unionByName(
        _join_on_match_keys(
            SCOPE_JOIN_KEY_EXPRS[1:], sessions_df, filters_df.filter(~has_location)
        )
    )


def _join_on_match_keys(
    key_exprs: Sequence[str],
    sessions_df: DataFrame,
    filters_df: DataFrame,
    request_count: int | None = None,
) -> DataFrame:
    exploded_df = sessions_df.selectExpr(
        "*", f"explode(array({', '.join(key_exprs)})) AS shelf"
    )
    if can_broadcast(filters_df, request_count):
        candidates_df = exploded_df.join(F.broadcast(filters_df), "shelf")
    else:
        candidates_df = two_sided_salted_join(
            exploded_df, filters_df, "shelf", "id", "message_id"
        )
    return candidates_df.filter(matches_session_filters()).drop("shelf")
