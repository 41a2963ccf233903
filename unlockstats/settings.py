"""Default thresholds and limits of the pipeline.

These are the values the original job used; every operator takes them as
keyword arguments so a caller can change them per run.
"""

# A row counts as actively played when its player count is strictly above this.
MIN_PLAYERS = 1
# An app reaches silver when it has at least this many active rows.
MIN_ACHIEVEMENTS = 10
# Lookups the stats service allows per key and UTC day.
MAX_CALLS = 100_000
# Calls whose replies land together; a stopped job repeats one such piece at most.
CALLS_PER_PIECE = 500
# A counted player lookup is stale when it is more than this many days behind the newest lookup.
STALE_DAYS = 7
# Size of the manual preview and the top-k reports.
PREVIEW_ROWS = 100
TOP_K = 100

# Layer (namespace) names and the table names inside them.
BRONZE, SILVER, GOLD = "bronze", "silver", "gold"
CATALOG_TABLE = "catalog"
PLAYER_COUNT_TABLE = "player_count"
ACHIEVEMENTS_TABLE = "global_achievements"
SUMMARY_TABLE = "app_achievement_summary"
HARDEST_TABLE = "hardest_achievements"
FRIENDLY_TABLE = "completion_friendly_games"
PLAYER_LOOKUPS_TABLE = "player_lookups"
ACHIEVEMENT_LOOKUPS_TABLE = "achievement_lookups"
HISTORY_TABLE = "summary_history"
CHART_TABLE = "completion_chart"
CHANGES_TABLE = "game_changes"
CURRENT_TABLE = "current_games"

# Base URL of the public stats service and its endpoint paths, relative to it.
STATS_BASE_URL = "https://api.steampowered.com"
PLAYERS_PATH = "ISteamUserStats/GetNumberOfCurrentPlayers/v1/"
ACHIEVEMENTS_PATH = "ISteamUserStats/GetGlobalAchievementPercentagesForApp/v2/"
