"""Lookup joins that enrich events with board ids and cards with board settings."""

from pyspark.sql import DataFrame

from flowgauge.functions.zones import zone_or_utc
from flowgauge.scale.joins import join_lookup


def card_boards(cards: DataFrame) -> DataFrame:
    """Return the card-to-board lookup table."""
    return cards.select("card_id", "board_id")


def with_board(events: DataFrame, cards: DataFrame) -> DataFrame:
    """Add `board_id` to events, dropping those with no match in `cards`."""
    return join_lookup(events, card_boards(cards), "card_id")


def with_board_settings(
    cards: DataFrame, boards: DataFrame, *settings: str
) -> DataFrame:
    """Left join board settings to cards; settings are null if the board is not in `boards`.

    The exception is `time_zone`, which is always valid and falls back to UTC.
    """
    board_settings = boards.select("board_id", *settings)
    if "time_zone" not in settings:
        return join_lookup(cards, board_settings, "board_id", "left")
    board_settings = board_settings.withColumn("time_zone", zone_or_utc("time_zone"))
    return join_lookup(cards, board_settings, "board_id", "left").fillna(
        {"time_zone": "UTC"}
    )
