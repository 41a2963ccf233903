"""Declared schemas of the landed and bronze tables.

Every table is read with its schema spelled out, so a batch whose column is
null throughout still gets the right type and a changed file fails loudly
instead of being re-inferred.
"""

from pyspark.sql import types as T

_L, _S, _I, _D, _TS = T.LongType(), T.StringType(), T.IntegerType(), T.DoubleType(), T.TimestampType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Catalog pages as fetched: one row per page of one crawl.
CATALOG_PAGES = _struct(
    ("load_id", _L), ("page", _L), ("fetched_at", _TS),
    ("status", _I), ("body", _S), ("error", _S),
)

# A lookup attempt against the stats service (player counts or achievements).
LOOKUP_RESPONSES = _struct(
    ("load_id", _L), ("appid", _L), ("requested_at", _TS),
    ("status", _I), ("body", _S), ("error", _S),
)

# Bronze catalog as earlier runs appended it.
APP_CATALOG = _struct(
    ("appid", _L), ("name", _S), ("source_page", _L),
    ("developer", _S), ("publisher", _S), ("owners", _S),
    ("positive", _L), ("negative", _L), ("ccu", _L), ("price", _L),
    ("discount", _L), ("average_forever", _L), ("languages", _S), ("genre", _S),
)

# Bronze player counts.
PLAYER_COUNTS = _struct(("appid", _L), ("name", _S), ("player_count", _L))

# Bronze achievement rates; silver and the hardest list share these columns.
ACHIEVEMENT_RATES = _struct(
    ("appid", _L), ("game_name", _S), ("achievement_name", _S),
    ("percentage", _D), ("player_count", _L),
)

# One table holding all three kinds of raw responses.
RESPONSES = _struct(
    ("kind", _S), ("load_id", _L), ("request_key", _L), ("at", _TS),
    ("status", _I), ("body", _S), ("error", _S),
)

# The summary of the games that are actively played now.
CURRENT_GAMES = _struct(
    ("appid", _L), ("total_achievements", _L), ("avg_completion_percent", _D),
    ("hardest_achievement_percent", _D), ("easiest_achievement_percent", _D), ("player_count", _L),
)

# What that summary needs to know of each app: its newest counted player lookup and its newest list.
APP_STATES = _struct(
    ("appid", _L),
    ("players", _struct(("requested_at", _TS), ("load_id", _L), ("player_count", _L))),
    ("list", _struct(("requested_at", _TS), ("load_id", _L), ("body", _S), *((f.name, f.dataType) for f in CURRENT_GAMES.fields[1:-1]))),
)

# What the summary needs to know of each achievement name that a game's rows carry.
NAME_TOTALS = _struct(
    ("appid", _L), ("game_name", _S), ("achievement_name", _S), ("rows", _L), ("pct_sum", _D), ("pct_n", _L),
    ("pct_min", _D), ("pct_max", _D), ("players", _L),
)
GAME_SUMMARY = _struct(("appid", _L), ("game_name", _S), *((f.name, f.dataType) for f in CURRENT_GAMES.fields[1:]))

TABLES = {
    "catalog_pages": CATALOG_PAGES,
    "app_catalog": APP_CATALOG,
    "player_responses": LOOKUP_RESPONSES,
    "achievement_responses": LOOKUP_RESPONSES,
    "player_counts": PLAYER_COUNTS,
    "achievement_rates": ACHIEVEMENT_RATES,
}

RATE_COLUMNS = [f.name for f in ACHIEVEMENT_RATES.fields]
