"""Passenger room locations parsed from the ``cabin`` column."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    count,
    explode,
    get,
    isnotnull,
    lit,
    regexp_extract_all,
    substr,
    transform,
)

from gangway.operators.lookup import Lookup, join_lookups
from gangway.operators.ordering import Blocks, running_totals
from gangway.operators.sharing import count_sharers
from gangway.runtime import checkpoint, checkpoint_with_sums, run_in_parallel
from gangway.sources.tables import KEY

# A room is a space-delimited token: an uppercase deck letter followed by one to nine digits.
ROOM_PATTERN = r"(?<![^ ])[A-Z][0-9]{1,9}(?![^ ])"
ROOMS_PER_DECK = 10**9


def cabin_locations(passengers: DataFrame) -> DataFrame:
    """Return each passenger's room count, first room's location, and number of other passengers sharing any room.

    ``deck_position`` is the fraction of the deck's rooms in this table that have a lower number. All columns after
    ``rooms`` are null for a passenger without a room.
    """
    rows = checkpoint(passengers.select(KEY, _parse_rooms().alias("held"))).withColumn(
        "room", get("held", 0)
    )
    jobs = partial(count_sharers, rows, KEY, "held", "cabin_mates"), partial(
        _build_deck_position_lookup, rows
    )
    with_cabin_mates, position_lookup = run_in_parallel(passengers.sparkSession, *jobs)
    return join_lookups(with_cabin_mates, position_lookup, row_key=KEY).selectExpr(
        KEY,
        "size(held) AS rooms",
        f"chr(room DIV {ROOMS_PER_DECK}) AS deck_letter",
        f"int(room % {ROOMS_PER_DECK}) AS room_number",
        "CASE room % 2 WHEN 1 THEN 'odd' WHEN 0 THEN 'even' END AS side",
        "deck_position",
        "cabin_mates",
    )


def _parse_rooms() -> Column:
    """Parse distinct rooms in input order, encoding each as an integer that sorts by deck and then room number."""

    def encode_room(token: Column) -> Column:
        return F.ascii(token).cast("bigint") * ROOMS_PER_DECK + substr(
            token, lit(2)
        ).cast("bigint")

    tokens = regexp_extract_all(coalesce("cabin", lit("")), lit(ROOM_PATTERN), 0)
    return array_distinct(transform(tokens, encode_room))


def _build_deck_position_lookup(rows: DataFrame) -> Lookup:
    occupancy = (
        rows.select(explode("held").alias("room"))
        .groupBy("room")
        .agg(count("*").alias("holders"))
    )
    rooms, sums = checkpoint_with_sums(
        occupancy.selectExpr("*", f"room DIV {ROOMS_PER_DECK} AS deck", "1 AS n")
    )
    ranked = running_totals(
        rooms, ["deck"], ["room"], ["n"], Blocks.fit(rooms, "room", rows=sums["rows"])
    )
    positions = ranked.selectExpr(
        "room", "holders", "(n_so_far - 1) / n_total AS deck_position"
    )
    return Lookup.build(positions, ["room"], needed=isnotnull("room"), demand="holders")
