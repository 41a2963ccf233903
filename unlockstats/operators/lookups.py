"""Stats-service lookups: worklists, budgets, response parsing and bronze rows.

The lookups themselves are landed as response rows (one per attempt), so
everything here is a relational job over those rows: the worklist is a
sorted table, the call budget a row-number cut, and picking the attempt
that counts an aggregation per (run, app).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unlockstats import settings
from unlockstats.functions import payloads as P
from unlockstats.operators.ranking import number_rows
from unlockstats.session import written_once

ATTEMPT = ["load_id", "appid"]


def with_lookup(responses: DataFrame, name: str = "l") -> DataFrame:
    """Add the parsed outcome of each achievement lookup as struct ``name`` (ok, elements).

    The body is parsed once per row.  The outcome comes out of a one-row
    generator, so a later filter on it stays above the parse instead of
    being pushed below it, where it would parse every body a second time
    and before the rows are spread over the cluster.
    """
    parsed = responses.withColumn("_parsed", P.json_object(F.col("body")))
    outcome = F.struct(P.achievement_lookup(F.col("status"), F.col("_parsed")).alias(name))
    return parsed.select(*responses.columns, F.inline_outer(F.array(outcome)))


# --- worklists -----------------------------------------------------------------

def named_apps(catalog: DataFrame) -> DataFrame:
    """Catalog entries with both an app id and a name; empty names pass, repeats stay."""
    return catalog.select("appid", "name").where(F.col("appid").isNotNull() & F.col("name").isNotNull())


def identified_apps(counts: DataFrame) -> DataFrame:
    """Player-count rows with an app id; zero-player apps pass, repeats stay."""
    return counts.select("appid", "name", "player_count").where(F.col("appid").isNotNull())


def player_call_order() -> list[Column]:
    """Order of a player-count run: app id, then name in binary order."""
    return [F.col("appid").asc(), F.col("name").asc()]


def achievement_call_order() -> list[Column]:
    """Order of an achievement run: most played first, then app id, then name."""
    return [F.col("player_count").desc_nulls_last(), F.col("appid").asc_nulls_last(),
            F.col("name").asc_nulls_last()]


def _first_calls(apps: DataFrame, max_calls: int) -> DataFrame:
    """The apps that the call budget reaches, with their positions."""
    numbered = number_rows(apps, player_call_order()).where(F.col("position") <= max_calls)
    return numbered.select("position", *apps.columns)


def player_worklist(catalog: DataFrame, max_calls: int = settings.MAX_CALLS) -> DataFrame:
    """The entries a player-count run looks up, in call order, within the budget.

    Every attempt uses budget, so the budget is a plain top-``max_calls``.
    """
    return _first_calls(named_apps(catalog), max_calls)


def achievement_worklist(counts: DataFrame) -> DataFrame:
    """All player-count rows numbered in achievement call order (no budget)."""
    rows = counts.select("appid", "name", "player_count")
    return number_rows(rows, achievement_call_order()).select("position", "appid", "name", "player_count")


# --- attempts ------------------------------------------------------------------

def latest_attempts(responses: DataFrame) -> DataFrame:
    """The attempt that counts per (run, app): latest request, then greater status, then body.

    A max over a struct is a partial aggregation, so retries of a hot app are
    reduced on the map side.
    """
    best = responses.groupBy(*ATTEMPT).agg(F.max(F.struct("requested_at", "status", "body")).alias("w"))
    return best.select(*ATTEMPT, "w.requested_at", "w.status", "w.body")


def parse_player_responses(responses: DataFrame) -> DataFrame:
    """Every player lookup with its count, 0 and ``counted = false`` when it reports none."""
    value = P.player_count_value(F.col("status"), F.col("body"))
    return responses.select("load_id", "appid", "requested_at", "status",
                            value.isNotNull().alias("counted"),
                            F.coalesce(value, F.lit(0).cast("bigint")).alias("player_count"))


def parse_achievement_responses(responses: DataFrame) -> DataFrame:
    """Every achievement lookup: whether it succeeded and how many elements it yields."""
    return with_lookup(responses).select(
        "load_id", "appid", "requested_at", "status", F.col("l.ok").alias("ok"),
        F.size("l.elements").cast("bigint").alias("elements"))


def achievement_rows(lookups: DataFrame, *carry: str) -> DataFrame:
    """One row per element of successful lookups (``l`` = :func:`achievement_lookup`)."""
    exploded = lookups.filter(F.col("l.ok")).select(*carry, F.explode("l.elements").alias("e"))
    return exploded.select(*carry, F.col("e.name").alias("achievement_name"),
                           P.percent_value(F.col("e.percent")).alias("percentage"))


def flatten_achievement_responses(responses: DataFrame) -> DataFrame:
    """Every successful lookup flattened to one row per achievement."""
    lookups = with_lookup(responses.select("load_id", "appid", "requested_at", "status", "body"))
    return achievement_rows(lookups, "load_id", "appid", "requested_at")


def _outcome(status: Column, body_outcome: Column) -> Column:
    return F.when(status.isNull(), "transport_error").when(status >= 400, "http_error").otherwise(body_outcome)


def classify_players(responses: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Outcome of each player lookup: transport_error, http_error, ok or bad_body."""
    count = P.player_count_value(F.col("status"), F.col("body"))
    outcome = _outcome(F.col("status"), F.when(count.isNotNull(), "ok").otherwise("bad_body"))
    return responses.select(F.lit("players").alias("kind"), "load_id", "appid", "requested_at", "status",
                            outcome.alias("outcome"), *carry)


def classify_achievements(responses: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Outcome of each achievement lookup: transport_error, http_error, ok, empty or bad_body."""
    looked = with_lookup(responses.select("load_id", "appid", "requested_at", "status", "body"))
    body_outcome = (F.when(~F.col("l.ok"), "bad_body")
                    .when(F.size("l.elements") == 0, "empty").otherwise("ok"))
    return looked.select(F.lit("achievements").alias("kind"), "load_id", "appid", "requested_at", "status",
                         _outcome(F.col("status"), body_outcome).alias("outcome"), *carry)


def classify_responses(players: DataFrame, achievements: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Player and achievement lookups with their outcomes, in one table keyed by kind; ``carry`` may name ``body``."""
    return classify_players(players, carry).unionByName(classify_achievements(achievements, carry))


def lookup_outcomes(classified: DataFrame) -> DataFrame:
    """Attempts and distinct apps per (kind, run, outcome)."""
    return classified.groupBy("kind", "load_id", "outcome").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_distinct("appid").alias("apps"))


# --- bronze ingestion ----------------------------------------------------------

def run_ids(responses: DataFrame) -> Column:
    """Scalar subquery: the array of run ids present in ``responses``."""
    return responses.select(F.collect_set("load_id")).scalar()


def ingest_player_counts(catalog: DataFrame, responses: DataFrame,
                         max_calls: int = settings.MAX_CALLS) -> DataFrame:
    """Bronze player counts: per run, the first ``max_calls`` worklist rows with their count.

    Failed or missing lookups give 0, as the service client reported them.
    """
    worklist = player_worklist(catalog, max_calls)
    per_run = worklist.withColumn("load_id", F.explode(run_ids(responses)))
    attempts = latest_attempts(responses.select("load_id", "appid", "requested_at", "status", "body"))
    counts = attempts.select(*ATTEMPT, P.player_count_value(F.col("status"), F.col("body")).alias("value"))
    joined = per_run.join(counts, ATTEMPT, "left")
    return joined.select("load_id", "appid", "name",
                         F.coalesce("value", F.lit(0).cast("bigint")).alias("player_count"))


def ok_attempts(responses: DataFrame) -> DataFrame:
    """Latest attempt per (run, app) with its parsed outcome as ``l``."""
    attempts = latest_attempts(responses.select("load_id", "appid", "requested_at", "status", "body"))
    return with_lookup(attempts).select(*ATTEMPT, "requested_at", "l")


def ingest_achievements(counts: DataFrame, responses: DataFrame,
                        max_calls: int | None = settings.MAX_CALLS) -> DataFrame:
    """Bronze achievement rows: per run, worklist rows through the ``max_calls``-th success, or all of them.

    Failed lookups are free.  The successful latest attempts are parsed and
    stored once; the budget is applied to (run, worklist row) keys before any
    list is flattened.
    """
    found = written_once(ok_attempts(responses).filter(F.col("l.ok")).select(*ATTEMPT, "l"), "achievement-lists")
    taken = identified_apps(counts).join(found.select(*ATTEMPT), "appid")
    if max_calls is not None:
        numbered = number_rows(taken, achievement_call_order(), partition_by=["load_id"], position="success")
        taken = numbered.filter(F.col("success") <= max_calls).drop("success")
    rows = achievement_rows(taken.join(found, ATTEMPT), "load_id", "appid", "name", "player_count")
    return rows.select("load_id", "appid", F.col("name").alias("game_name"), "achievement_name",
                       "percentage", "player_count")


# --- quota and progress --------------------------------------------------------

def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def daily_quota_usage(players: DataFrame, achievements: DataFrame,
                      quota: int = settings.MAX_CALLS) -> DataFrame:
    """Calls of both kinds per UTC day, failures, and whether the day went over quota."""
    def calls(df, kind):
        return df.select(utc_day(F.col("requested_at")).alias("day"), F.lit(kind).alias("kind"),
                         (F.col("status").isNull() | (F.col("status") >= 400)).alias("failed"))
    both = calls(players, "players").unionByName(calls(achievements, "achievements"))
    agg = both.groupBy("day").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(F.col("kind") == "players", 1)).alias("player_calls"),
        F.count(F.when(F.col("kind") == "achievements", 1)).alias("achievement_calls"),
        F.count(F.when(F.col("failed"), 1)).alias("failed"))
    return agg.select("day", "calls", "player_calls", "achievement_calls", "failed",
                      (F.col("calls") > quota).alias("over_quota"))


def plan_lookup_days(counts: DataFrame, responses: DataFrame,
                     per_day: int = settings.MAX_CALLS) -> DataFrame:
    """Day on which each achievement worklist row is looked up, resuming each day.

    Outcomes come from the earliest run.  ``day = 1 + successes before the
    row // per_day``, with a running count computed without a global window.
    """
    first_run = responses.select(F.min("load_id")).scalar()
    attempts = ok_attempts(responses.filter(F.col("load_id") == first_run))
    ok = attempts.filter(F.col("l.ok")).select("appid", F.lit(1).alias("ok_flag"))
    rows = counts.select("appid", "name", "player_count").join(ok, "appid", "left").select(
        "appid", "name", "player_count", F.coalesce("ok_flag", F.lit(0)).alias("ok_flag"))
    numbered = number_rows(rows, achievement_call_order(), running={"before": "ok_flag"})
    return numbered.select(
        "position", "appid", (F.col("ok_flag") == 1).alias("succeeded"),
        (F.lit(1) + F.floor(F.col("before") / F.lit(per_day))).cast("int").alias("day"))


def plan_full_refresh(catalog: DataFrame, players: DataFrame, achievements: DataFrame,
                      per_day: int = settings.MAX_CALLS) -> DataFrame:
    """Both lookups of every named app in the order in which to refresh them, with the quota day of each.

    Lookups that never succeeded come first, most players first; the others
    follow by players times the age of the last success.
    """
    tried = written_once(classify_responses(players, achievements).groupBy("kind", "appid").agg(
        F.max(F.when(F.col("outcome").isin("ok", "empty"), F.col("requested_at"))).alias("last_success"),
        F.max("requested_at").alias("last_try")), "last-successes")
    counts = parse_player_responses(players).where("counted").groupBy("appid").agg(
        F.max(F.struct("requested_at", "load_id", "player_count")).alias("seen")).select("appid", "seen.player_count")
    kinds = F.explode(F.array(F.lit("players"), F.lit("achievements")))
    calls = named_apps(catalog).select("appid").distinct().withColumn("kind", kinds).join(tried.drop("last_try"), ["kind", "appid"], "left")
    calls = calls.join(counts, "appid", "left").withColumn("player_count", F.coalesce("player_count", F.lit(0)))
    age = F.unix_micros(tried.select(F.max("last_try")).scalar()) - F.unix_micros("last_success")
    exact = lambda number: number.cast("decimal(19,0)")
    weight = F.when(F.col("last_success").isNull(), exact(F.col("player_count"))).otherwise(exact(F.col("player_count")) * exact(age))
    calls = calls.select("kind", "appid", "player_count", "last_success", weight.alias("_weight"))
    order = [F.col("last_success").isNotNull().asc(), F.col("_weight").desc(), F.col("appid").asc(), F.col("kind").asc()]
    day = (F.lit(1) + F.floor((F.col("position") - 1) / F.lit(per_day))).cast("int")
    return number_rows(calls, order).select("position", day.alias("day"), "kind", "appid", "player_count", "last_success")


def resume_achievement_load(counts: DataFrame, loaded: DataFrame) -> DataFrame:
    """Worklist rows still to look up: apps without any bronze achievement row yet."""
    done = loaded.select("appid").distinct()
    rest = counts.select("appid", "name", "player_count").join(done, "appid", "left_anti")
    return number_rows(rest, achievement_call_order()).select("position", "appid", "name", "player_count")


def resume_player_count_load(catalog: DataFrame, counted: DataFrame,
                             max_calls: int = settings.MAX_CALLS) -> DataFrame:
    """Next catalog entries to look up: apps with no bronze player count yet."""
    done = counted.select("appid").distinct()
    rest = named_apps(catalog).join(done, "appid", "left_anti")
    return _first_calls(rest, max_calls)


def lookup_coverage(catalog: DataFrame, counts: DataFrame, players: DataFrame,
                    achievements: DataFrame) -> DataFrame:
    """Per run: worklist apps, how many got an attempt, how many not, and extra apps."""
    def coverage(kind, apps, responses):
        apps = apps.select("appid").distinct().withColumn("in_list", F.lit(True))
        tried = responses.select("load_id", "appid").distinct()
        runs = responses.select("load_id").distinct()
        total = apps.groupBy().agg(F.count(F.lit(1)).alias("apps"))
        hits = tried.join(apps, "appid", "left").groupBy("load_id").agg(
            F.count(F.when(F.col("in_list"), 1)).alias("attempted"),
            F.count(F.when(F.col("in_list").isNull(), 1)).alias("extra"))
        return (runs.join(hits, "load_id", "left")
                .select(F.lit(kind).alias("kind"), "load_id",
                        total.select("apps").scalar().alias("apps"),
                        F.coalesce("attempted", F.lit(0)).alias("attempted"),
                        F.coalesce("extra", F.lit(0)).alias("extra")))
    out = coverage("players", named_apps(catalog), players).unionByName(
        coverage("achievements", counts, achievements))
    return out.select("kind", "load_id", "apps", "attempted",
                      (F.col("apps") - F.col("attempted")).alias("missing"), "extra")


def lookup_urls(requests: DataFrame, base_url: str, players_path: str = settings.PLAYERS_PATH,
                achievements_path: str = settings.ACHIEVEMENTS_PATH) -> DataFrame:
    """Add each request's ``url``, from its ``kind`` and ``appid``, with exactly one slash between base and path."""
    base = base_url.rstrip("/")

    def url(path, param):
        return F.concat(F.lit(f"{base}/{path.lstrip('/')}?{param}="), F.col("appid").cast("string"))
    return requests.withColumn("url", F.when(F.col("kind") == "players", url(players_path, "appid"))
                               .otherwise(url(achievements_path, "gameid")))


def build_lookup_requests(catalog: DataFrame, base_url: str, players_path: str = settings.PLAYERS_PATH,
                          achievements_path: str = settings.ACHIEVEMENTS_PATH) -> DataFrame:
    """Two lookup URLs per named app."""
    apps = named_apps(catalog).select("appid").distinct()
    kinds = F.explode(F.array(F.lit("players"), F.lit("achievements")))
    return lookup_urls(apps.select(kinds.alias("kind"), "appid"), base_url, players_path, achievements_path)


# --- change over runs ----------------------------------------------------------

def consecutive_runs(responses: DataFrame) -> DataFrame:
    """(load_id, next_load_id) for each pair of consecutive run ids.

    The window runs over the distinct run ids only, one row per lookup run.
    """
    runs = responses.select("load_id").distinct()
    w = Window.orderBy("load_id")
    return runs.select("load_id", F.lead("load_id").over(w).alias("next_load_id"))


def pair_with_previous_run(values: DataFrame, runs: DataFrame, key: list[str], value: str) -> DataFrame:
    """Rows (key, previous_load_id, load_id, previous value, value) for consecutive runs with both values.

    Each value is sent once as the current value of its run and once as the
    previous value of the next run; one aggregation on (key, run) pairs
    them, so the values are computed and shuffled once, with no self-join.
    """
    tagged = values.join(F.broadcast(runs), "load_id").select(
        *key, F.explode(F.array(
            F.struct(F.col("load_id").alias("run"), F.lit(None).cast("bigint").alias("prev_run"),
                     F.col(value).alias("cur"), F.lit(None).cast(values.schema[value].dataType).alias("prev")),
            F.struct(F.col("next_load_id").alias("run"), F.col("load_id").alias("prev_run"),
                     F.lit(None).cast(values.schema[value].dataType).alias("cur"), F.col(value).alias("prev")),
        )).alias("t")).filter(F.col("t.run").isNotNull())
    paired = tagged.groupBy(*key, F.col("t.run").alias("load_id")).agg(
        F.max("t.prev_run").alias("previous_load_id"), F.max("t.cur").alias("cur"), F.max("t.prev").alias("prev"))
    return paired.filter(F.col("cur").isNotNull() & F.col("prev").isNotNull())


def player_count_history(responses: DataFrame) -> DataFrame:
    """Per app and lookup run, the count its latest attempt reported (runs without a count left out)."""
    attempts = latest_attempts(responses.select("load_id", "appid", "requested_at", "status", "body"))
    return attempts.select("appid", "load_id", "requested_at",
                           P.player_count_value(F.col("status"), F.col("body")).alias("player_count")).filter(
        F.col("player_count").isNotNull())


def player_count_changes(responses: DataFrame) -> DataFrame:
    """Per app and pair of consecutive runs where both report a count, the change."""
    attempts = latest_attempts(responses.select("load_id", "appid", "requested_at", "status", "body"))
    values = attempts.select(*ATTEMPT, P.player_count_value(F.col("status"), F.col("body")).alias("v")) \
        .filter(F.col("v").isNotNull())
    paired = pair_with_previous_run(values, consecutive_runs(responses), ["appid"], "v")
    return paired.select("appid", "previous_load_id", "load_id", F.col("prev").alias("previous_count"),
                         F.col("cur").alias("player_count"), (F.col("cur") - F.col("prev")).alias("change"))


def distinct_elements(lookups: DataFrame, *carry: str) -> DataFrame:
    """Each parsed lookup's ``elements`` with a name, the last of those that share one.

    Repeats lie within one list, so they are dropped there, without a shuffle:
    sorted by name and place, an element stays when the next one has another name.
    The result comes out of a one-row generator: a filter on it, also the one that
    Spark derives from a later explode, would otherwise move below the sort and
    sort the list again for each of its elements.
    """
    placed = F.transform("l.elements", lambda e, place: F.struct(e["name"].alias("name"), place.alias("place"),
                                                                 e["percent"].alias("percent")))
    last = F.filter("_sorted", lambda e, i: e["name"].isNotNull() & ~e["name"].eqNullSafe(
        F.get(F.col("_sorted"), i + 1)["name"]))
    lists = lookups.select(*carry, F.sort_array(placed).alias("_sorted"))
    return lists.select(*carry, F.inline_outer(F.array(F.struct(last.alias("elements")))))


def last_element_per_name(lookups: DataFrame) -> DataFrame:
    """Per ok lookup and non-null name, the last element with that name."""
    lists = distinct_elements(lookups.filter(F.col("l.ok")), *ATTEMPT, "requested_at")
    elements = lists.select(*ATTEMPT, "requested_at", F.explode("elements").alias("e"))
    return elements.select(*ATTEMPT, "requested_at", F.col("e.name").alias("achievement_name"),
                           P.percent_value(F.col("e.percent")).alias("percentage"))


def achievement_rate_drift(responses: DataFrame) -> DataFrame:
    """Per achievement and pair of consecutive runs with a rate in both, the change."""
    rates = last_element_per_name(ok_attempts(responses))  # pairs leave out missing rates; a filter here would read each rate twice
    paired = pair_with_previous_run(rates, consecutive_runs(responses), ["appid", "achievement_name"], "percentage")
    return paired.select("appid", "achievement_name", "previous_load_id", "load_id",
                         F.col("prev").alias("previous_percentage"), F.col("cur").alias("percentage"),
                         (F.col("cur") - F.col("prev")).alias("change"))


# --- current tables (merge) ----------------------------------------------------

def counted_runs(responses: DataFrame) -> DataFrame:
    """Per (run, app): the count of its latest attempt, when that attempt reported one."""
    attempts = latest_attempts(responses.select("load_id", "appid", "requested_at", "status", "body"))
    return attempts.select("appid", P.player_count_value(F.col("status"), F.col("body")).alias("player_count"),
                           F.col("load_id").alias("source_load_id"), "requested_at").filter(F.col("player_count").isNotNull())


def seed_player_counts(counts: DataFrame) -> DataFrame:
    """Current table seeded from bronze: greatest non-null count per app, no source run."""
    return counts.groupBy("appid").agg(F.max("player_count").alias("player_count")).select(
        "appid", "player_count", F.lit(None).cast("bigint").alias("source_load_id"),
        F.lit(None).cast("timestamp").alias("requested_at"))


def merge_player_counts(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge counted lookups into the current table keyed by appid.

    Runs apply in ascending run id, so the update from the greatest run wins,
    and within a run its latest lookup; seeded rows (no run) lose to any update.
    Merging a run again is a no-op.
    """
    rows = current.unionByName(updates, allowMissingColumns=True)
    if "requested_at" not in rows.columns:
        rows = rows.withColumn("requested_at", F.lit(None).cast("timestamp"))
    best = rows.groupBy("appid").agg(F.max(F.struct("source_load_id", "requested_at", "player_count")).alias("w"))
    return best.select("appid", "w.player_count", "w.source_load_id", "w.requested_at").select(current.columns)


def latest_achievement_lists(responses: DataFrame) -> DataFrame:
    """Per app, its newest ok lookup (latest request, then greater run, then body), parsed once."""
    ok = with_lookup(responses.select("load_id", "appid", "requested_at", "status", "body")).filter(F.col("l.ok"))
    best = ok.groupBy("appid").agg(F.max(F.struct("requested_at", "load_id", "body", "l")).alias("w"))
    return best.select("appid", "w.requested_at", "w.load_id", "w.l")


def listed_rates(lists: DataFrame) -> DataFrame:
    """Rows of parsed lists in the layout of the current table: one per non-null name, last element wins."""
    return last_element_per_name(lists).select("appid", "achievement_name", "percentage", "load_id", "requested_at")


def current_achievement_rates(responses: DataFrame) -> DataFrame:
    """Rows of each app's newest ok list."""
    return listed_rates(latest_achievement_lists(responses))


def earlier_and_newest_run(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The responses of all runs but the newest, and those of the newest."""
    newest = responses.select(F.max("load_id")).scalar()
    return responses.filter(F.col("load_id") < newest), responses.filter(F.col("load_id") == newest)


def stale_player_counts(responses: DataFrame, days: int = settings.STALE_DAYS) -> DataFrame:
    """Apps whose newest counted lookup is over ``days`` days older than the newest lookup of any app.

    Apps that never had a counted lookup are stale too, with nulls.
    """
    counted = P.player_count_value(F.col("status"), F.col("body")).isNotNull()
    newest = responses.select(F.max("requested_at")).scalar()
    apps = responses.groupBy("appid").agg(F.max(F.when(counted, F.col("requested_at"))).alias("newest_counted_at"))
    day = 86_400_000_000
    behind = F.unix_micros(newest) - F.unix_micros("newest_counted_at")
    return (apps.withColumn("_behind", behind)
            .filter(F.col("_behind").isNull() | (F.col("_behind") > days * day))
            .select("appid", "newest_counted_at", F.floor(F.col("_behind") / day).cast("int").alias("days_behind")))


def merge_achievement_rates(current: DataFrame, incoming: DataFrame, lists: DataFrame | None = None,
                            current_lists: DataFrame | None = None) -> DataFrame:
    """Replace an app's rows whenever the incoming list is newer or the same; older lists are ignored.

    ``lists`` and ``current_lists`` (``appid``, ``requested_at``, ``load_id``) name
    every incoming and every current list, empty ones too: an empty list removes
    the rows of older ones, whichever of the two arrives first.  Without them, only
    lists with rows count.
    """
    version = ["appid", "requested_at", "load_id"]
    versions = ((current if current_lists is None else current_lists).select(*version, F.lit(False).alias("new"))
                .unionByName((incoming if lists is None else lists).select(*version, F.lit(True).alias("new"))))
    newest = versions.groupBy("appid").agg(F.max(F.struct("requested_at", "load_id", "new")).alias("w")).select("appid", "w.*")
    chosen = lambda new: newest.where(F.col("new") == new).drop("new")
    return (current.join(chosen(False), version, "left_semi")
            .unionByName(incoming.join(chosen(True), version, "left_semi"))
            .select("appid", "achievement_name", "percentage", "load_id", "requested_at"))


# SQL (DuckDB dialect) stating the results of the relational lookup reports, used in tests.
PLAYER_LOOKUP_WORKLIST_SQL = """
WITH w AS (SELECT ROW_NUMBER() OVER (ORDER BY appid, name) AS position, appid, name
           FROM app_catalog WHERE appid IS NOT NULL AND name IS NOT NULL)
SELECT * FROM w WHERE position <= 100000
"""

ACHIEVEMENT_LOOKUP_WORKLIST_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY player_count DESC NULLS LAST, appid, name) AS position, appid, name, player_count
FROM player_counts
"""

RESUME_ACHIEVEMENT_LOAD_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY player_count DESC NULLS LAST, appid, name) AS position, appid, name, player_count
FROM player_counts WHERE appid NOT IN (SELECT appid FROM achievement_rates WHERE appid IS NOT NULL)
"""

RESUME_PLAYER_COUNT_LOAD_SQL = """
WITH w AS (SELECT ROW_NUMBER() OVER (ORDER BY appid, name) AS position, appid, name FROM app_catalog
           WHERE appid IS NOT NULL AND name IS NOT NULL
             AND appid NOT IN (SELECT appid FROM player_counts WHERE appid IS NOT NULL))
SELECT * FROM w WHERE position <= 100000
"""

DAILY_QUOTA_USAGE_SQL = """
WITH calls AS (
  SELECT CAST(timezone('UTC', requested_at) AS DATE) AS day, 'p' AS kind, status FROM player_responses
  UNION ALL
  SELECT CAST(timezone('UTC', requested_at) AS DATE), 'a', status FROM achievement_responses)
SELECT day, COUNT(*) AS calls, COUNT(*) FILTER (WHERE kind = 'p') AS player_calls,
       COUNT(*) FILTER (WHERE kind = 'a') AS achievement_calls,
       COUNT(*) FILTER (WHERE status IS NULL OR status >= 400) AS failed, COUNT(*) > 100000 AS over_quota
FROM calls GROUP BY day
"""

LOOKUP_COVERAGE_SQL = """
WITH papps AS (SELECT DISTINCT appid FROM app_catalog WHERE appid IS NOT NULL AND name IS NOT NULL),
aapps AS (SELECT DISTINCT appid FROM player_counts),
runs AS (
  SELECT 'players' AS kind, load_id, appid FROM player_responses
  UNION ALL SELECT 'achievements', load_id, appid FROM achievement_responses),
per_run AS (
  SELECT kind, load_id,
         (CASE kind WHEN 'players' THEN (SELECT COUNT(*) FROM papps) ELSE (SELECT COUNT(*) FROM aapps) END) AS apps,
         COUNT(DISTINCT appid) FILTER (WHERE (kind = 'players' AND appid IN (SELECT appid FROM papps))
                                   OR (kind = 'achievements' AND appid IN (SELECT appid FROM aapps))) AS attempted,
         COUNT(DISTINCT appid) FILTER (WHERE NOT ((kind = 'players' AND appid IN (SELECT appid FROM papps))
                                   OR (kind = 'achievements' AND appid IN (SELECT appid FROM aapps)))) AS extra
  FROM runs GROUP BY kind, load_id)
SELECT kind, load_id, apps, attempted, apps - attempted AS missing, extra FROM per_run
"""

BUILD_LOOKUP_REQUESTS_SQL = """
WITH apps AS (SELECT DISTINCT appid FROM app_catalog WHERE appid IS NOT NULL AND name IS NOT NULL)
SELECT 'players' AS kind, appid,
       'https://api.steampowered.com/ISteamUserStats/GetNumberOfCurrentPlayers/v1/?appid=' || appid AS url FROM apps
UNION ALL
SELECT 'achievements', appid,
       'https://api.steampowered.com/ISteamUserStats/GetGlobalAchievementPercentagesForApp/v2/?gameid=' || appid
FROM apps
"""

UNION_RESPONSES_SQL = """
SELECT 'catalog' AS kind, load_id, page AS request_key, fetched_at AS at, status, body, error FROM catalog_pages
UNION ALL
SELECT 'players', load_id, appid, requested_at, status, body, error FROM player_responses
UNION ALL
SELECT 'achievements', load_id, appid, requested_at, status, body, error FROM achievement_responses
"""
