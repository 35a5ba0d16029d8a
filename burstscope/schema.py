"""Column lists and types of the review tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 24 columns of an exported review record, in table order, with their types.
REVIEW_FIELDS: list[tuple[str, T.DataType]] = [
    ("recommendationid", T.LongType()),
    ("appid", T.LongType()),
    ("game", T.StringType()),
    ("author_steamid", T.LongType()),
    ("author_num_games_owned", T.LongType()),
    ("author_num_reviews", T.LongType()),
    ("author_playtime_forever", T.LongType()),
    ("author_playtime_last_two_weeks", T.LongType()),
    ("author_playtime_at_review", T.LongType()),
    ("author_last_played", T.LongType()),
    ("language", T.StringType()),
    ("review", T.StringType()),
    ("timestamp_created", T.LongType()),
    ("timestamp_updated", T.LongType()),
    ("voted_up", T.IntegerType()),
    ("votes_up", T.LongType()),
    ("votes_funny", T.LongType()),
    ("weighted_vote_score", T.DoubleType()),
    ("comment_count", T.LongType()),
    ("steam_purchase", T.IntegerType()),
    ("received_for_free", T.IntegerType()),
    ("written_during_early_access", T.IntegerType()),
    ("hidden_in_steam_china", T.IntegerType()),
    ("steam_china_location", T.StringType()),
]

REVIEW_COLUMNS: list[str] = [name for name, _ in REVIEW_FIELDS]

REVIEW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in REVIEW_FIELDS])

# Epoch-second columns that cleaning turns into timestamps, with their new names.
EPOCH_RENAMES: dict[str, str] = {
    "author_last_played": "author_last_played_at",
    "timestamp_created": "created_at",
    "timestamp_updated": "updated_at",
}

# Metrics that cleaning standardizes, with the names of their z-score columns.
STANDARDIZED: dict[str, str] = {
    "author_playtime_forever": "playtime_forever_norm",
    "author_num_reviews": "num_reviews_norm",
    "weighted_vote_score": "weighted_score_norm",
    "votes_up": "votes_up_norm",
    "votes_funny": "votes_funny_norm",
}

# Clean table columns before the z-scores: the raw columns without the location,
# with the three epoch columns renamed.
CLEAN_BASE_COLUMNS: list[str] = [
    EPOCH_RENAMES.get(c, c) for c in REVIEW_COLUMNS if c != "steam_china_location"
]

CLEAN_COLUMNS: list[str] = CLEAN_BASE_COLUMNS + list(STANDARDIZED.values())
