"""Catalog crawl: page validation, the valid prefix of each crawl, entries and fields.

A crawl stops at its first bad page: later pages are dropped even when they
are valid.  That is a cut, not a filter, so the cut is computed per crawl
as the least bad or missing page number and applied with a join against
one row per crawl.  Bodies are parsed once into a table of their own, which
both the cuts (from its narrow columns) and the entries are read from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unlockstats.functions import payloads as P
from unlockstats.session import written_once

PAGE = ["load_id", "page"]

# Fields of a catalog entry's payload, by the column type they are exposed as.
INTEGER_FIELDS = ("positive", "negative", "ccu", "price", "initialprice", "discount",
                  "average_forever", "median_forever", "userscore")
TEXT_FIELDS = ("developer", "publisher", "owners", "score_rank", "languages", "genre")


def page_entries_map(body: Column) -> Column:
    """map<key, variant> of a body that is one JSON object, else null (last value of a repeated key)."""
    return F.try_variant_get(P.json_object(body), "$", "map<string,variant>")


def stop_reason(body: Column, entries: Column) -> Column:
    """Why a page ends its crawl, or null for a valid page."""
    text = F.regexp_replace(body, r"^\s+|\s+$", "")
    return (F.when(body.isNull(), "null_body")
            .when(~text.startswith("{"), "not_object")
            .when(entries.isNull(), "bad_json")
            .when(F.size(entries) == 0, "empty"))


def checked_pages(pages: DataFrame) -> DataFrame:
    """Pages with their parsed entries and ``problem``: why the page would stop its crawl (null when valid).

    The result comes out of a one-row generator so that filters on it run
    after the single parse of each body rather than being pushed below it.
    """
    parsed = pages.select("load_id", "page", "fetched_at", "body",
                          page_entries_map(F.col("body")).alias("_entries"))
    checked = F.struct(F.col("_entries").alias("entries"),
                       stop_reason(F.col("body"), F.col("_entries")).alias("problem"))
    return parsed.select("load_id", "page", "fetched_at", F.inline_outer(F.array(checked)))


def crawl_cuts(checked: DataFrame) -> DataFrame:
    """Per crawl: the first page that is missing or bad, and why.

    ``checked`` has ``load_id, page, problem`` and is read twice, so it should
    be a stored table.  A page number is missing when it is 0 or follows a
    present page and is not present itself; the anti-join finds those without
    ordering pages.
    """
    present = checked.select("load_id", "page").distinct()
    gaps = (present.select("load_id", (F.col("page") + 1).alias("page"))
            .unionByName(present.select("load_id", F.lit(0).cast("bigint").alias("page")))
            .join(present, PAGE, "left_anti")
            .select("load_id", "page", F.lit("missing").alias("reason")))
    bad = checked.filter(F.col("problem").isNotNull()).select(
        "load_id", "page", F.col("problem").alias("reason"))
    first = gaps.unionByName(bad).groupBy("load_id").agg(
        F.min(F.struct("page", "reason")).alias("cut"))
    return first.select("load_id", F.col("cut.page").alias("stop_page"),
                        F.col("cut.reason").alias("stop_reason"))


def with_cuts(checked: DataFrame) -> DataFrame:
    """Stored checked pages with their crawl's cut.

    The cuts are one small row per crawl, so they are sent to the pages; a join
    by crawl would gather each crawl's pages in one partition.
    """
    return checked.join(F.broadcast(crawl_cuts(checked)), "load_id")


def page_sizes(pages: DataFrame) -> DataFrame:
    """Every page's problem and number of entries, stored after one parse of the bodies."""
    sizes = checked_pages(pages).select("load_id", "page", "problem", F.size("entries").cast("bigint").alias("entries"))
    return written_once(sizes, "page-sizes")


def valid_page_prefix(pages: DataFrame) -> DataFrame:
    """Per crawl, the pages before its first bad or missing page and their entry counts."""
    return with_cuts(page_sizes(pages)).filter(F.col("page") < F.col("stop_page")).select("load_id", "page", "entries")


def app_key(key: Column) -> Column:
    """App id of an entry key: the key read as an integer, null when it is not one."""
    return P.integer_text(key)


def catalog_entries(pages: DataFrame) -> DataFrame:
    """One row per distinct key of every kept page, with its payload as VARIANT."""
    parsed = checked_pages(pages).select("load_id", "page", "fetched_at", "problem", "entries")
    kept = with_cuts(written_once(parsed, "parsed-pages")).filter(F.col("page") < F.col("stop_page"))
    exploded = kept.select("load_id", F.col("page").alias("source_page"), "fetched_at",
                           F.explode("entries").alias("key", "payload"))
    return exploded.select("load_id", "source_page", "fetched_at", "key",
                           app_key(F.col("key")).alias("appid"), "payload")


def entry_name(payload: Column) -> Column:
    """The payload's name: a JSON string unescaped, other values as JSON text."""
    return P.text_value(F.try_variant_get(payload, "$.name", "variant"))


def ingest_catalog(pages: DataFrame) -> DataFrame:
    """Bronze catalog rows: one per app entry of each crawl's valid prefix."""
    entries = catalog_entries(pages)
    return entries.select("load_id", "source_page", "appid", entry_name(F.col("payload")).alias("name"))


def widen_attributes(entries: DataFrame, fields: dict[str, str] | None = None) -> DataFrame:
    """Payload fields of each entry as typed columns.

    ``fields`` maps a field name to ``bigint``, ``double`` or ``string``.  By
    default the catalog's known integer and text fields are exposed; pass
    ``fields={}`` to discover every field and its type with
    :func:`profile_fields` first (one small row per field name reaches the
    driver to build the projection).  Integers are strict (a JSON integer or
    text holding only an integer), doubles accept numbers and decimal text,
    and text keeps JSON strings exactly and other values as JSON text.
    """
    if fields is None:
        fields = {**{name: "string" for name in TEXT_FIELDS}, **{name: "bigint" for name in INTEGER_FIELDS}}
    elif not fields:
        fields = {r["field"]: r["type"] for r in profile_fields(entries).orderBy("field").collect()}
    return entries.select("load_id", "source_page", "appid", *payload_fields(fields))


def payload_fields(fields: dict[str, str]) -> list[Column]:
    """Fields of ``payload`` as columns of the types ``bigint``, ``double`` or ``string``."""
    readers = {"bigint": P.strict_integer, "double": P.loose_double, "string": P.text_value}

    def field(name):
        return F.try_variant_get(F.col("payload"), "$" + _json_path_step(name), "variant")

    return [readers[kind](field(name)).alias(name) for name, kind in fields.items()]


def _json_path_step(name: str) -> str:
    """A field name as a JSON path step: ``.name`` for plain words, else ``["name"]``."""
    if name.isascii() and name.replace("_", "a").isalnum() and not name[:1].isdigit():
        return "." + name
    return '["' + name.replace('"', '\\"') + '"]'


def profile_fields(entries: DataFrame) -> DataFrame:
    """Per payload field: entries having it, JSON nulls, and the narrowest column type."""
    fields = entries.select(F.explode(F.try_variant_get(F.col("payload"), "$", "map<string,variant>"))
                            .alias("field", "value"))
    v = F.col("value")
    t = P.json_type(v)
    is_null = t == "VOID"
    text = F.when(t == "STRING", F.try_variant_get(v, "$", "string"))
    is_int = (t == "BIGINT") | text.rlike(P.STRICT_INTEGER_TEXT)
    is_num = P.is_number(v) | P.decimal_text(text).isNotNull()
    typed = fields.select("field", is_null.alias("is_null"),
                          F.coalesce(is_int, F.lit(False)).alias("is_int"),
                          F.coalesce(is_num, F.lit(False)).alias("is_num"))
    agg = typed.groupBy("field").agg(
        F.count(F.lit(1)).alias("present"),
        F.count(F.when(F.col("is_null"), 1)).alias("nulls"),
        F.count(F.when(~F.col("is_null") & ~F.col("is_int"), 1)).alias("not_int"),
        F.count(F.when(~F.col("is_null") & ~F.col("is_num"), 1)).alias("not_num"))
    kind = (F.when(F.col("present") == F.col("nulls"), "string")
            .when(F.col("not_int") == 0, "bigint")
            .when(F.col("not_num") == 0, "double")
            .otherwise("string"))
    return agg.select("field", "present", "nulls", kind.alias("type"))


def catalog_repeats(entries: DataFrame) -> DataFrame:
    """Apps listed more than once within one crawl, with the pages holding them."""
    per_page = entries.filter(F.col("appid").isNotNull()).groupBy("load_id", "appid", "source_page").agg(
        F.count(F.lit(1)).alias("n"))
    return (per_page.groupBy("load_id", "appid")
            .agg(F.sum("n").alias("entries"), F.sort_array(F.collect_list("source_page")).alias("pages"))
            .filter(F.col("entries") >= 2)
            .select("load_id", "appid", F.col("entries").cast("bigint"), "pages"))


def crawl_report(pages: DataFrame) -> DataFrame:
    """Per crawl: pages fetched, where and why ingestion stopped, entries kept."""
    joined = with_cuts(page_sizes(pages))
    before = F.col("page") < F.col("stop_page")
    return joined.groupBy("load_id", "stop_page", "stop_reason").agg(
        F.count(F.lit(1)).alias("pages"),
        F.coalesce(F.sum(F.when(before, F.col("entries"))), F.lit(0)).cast("bigint").alias("entries"),
        F.count(F.when(F.col("page") > F.col("stop_page"), 1)).alias("pages_after_stop"),
    ).select("load_id", "pages", "stop_page", "stop_reason",
             F.col("stop_page").alias("kept_pages"), "entries", "pages_after_stop")


def latest_entries(entries: DataFrame) -> DataFrame:
    """One current entry per app: latest fetched_at, then greater load_id, then page."""
    named = entries.filter(F.col("appid").isNotNull()).select(
        "appid", entry_name(F.col("payload")).alias("name"), "load_id", "source_page", "fetched_at")
    return merge_catalog(None, named)


def merge_catalog(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge entries into a current catalog keyed by appid; the newest entry wins.

    Re-merging rows already in the table changes nothing.
    """
    rows = incoming if current is None else current.unionByName(incoming)
    best = rows.groupBy("appid").agg(F.max(F.struct("fetched_at", "load_id", "source_page", "name")).alias("w"))
    return best.select("appid", "w.name", "w.load_id", "w.source_page", "w.fetched_at")


ATTRIBUTES = {"developer": "string", "publisher": "string", "genre": "string", "owners": "string",
              "price": "bigint", "positive": "bigint", "negative": "bigint"}


def current_attributes(entries: DataFrame) -> DataFrame:
    """Attributes of each app's current entry, the one :func:`merge_catalog` keeps."""
    typed = entries.filter(F.col("appid").isNotNull()).select(
        "appid", F.struct("fetched_at", "load_id", "source_page", entry_name(F.col("payload")).alias("name"),
                          *payload_fields(ATTRIBUTES)).alias("entry"))
    best = typed.groupBy("appid").agg(F.max("entry").alias("w"))
    return best.select("appid", *[F.col(f"w.{name}") for name in ATTRIBUTES])


def priced_entries(entries: DataFrame) -> DataFrame:
    """Entries with an app id as history input: name, price in cents, and where and when they were seen."""
    return entries.filter(F.col("appid").isNotNull()).select(
        "appid", *payload_fields({"name": "string", "price": "bigint"}), "fetched_at", "load_id", "source_page")


def merge_history(history: DataFrame | None, entries: DataFrame) -> DataFrame:
    """Merge entries of :func:`priced_entries` into the history of names and prices.

    A version opens when an app's name or price differs from the entry before
    it (by fetch time, crawl, page) and closes when the next one opens.  Merging
    entries again changes nothing.  Entries must not be older than the newest
    ones merged before, since a version keeps only the entry that opened it.
    """
    seen = entries.select("appid", "name", "price", "fetched_at", "load_id", "source_page")
    if history is not None:
        seen = seen.unionByName(history.select("appid", "name", "price", F.col("valid_from").alias("fetched_at"),
                                               "load_id", "source_page"))
    in_order = Window.partitionBy("appid").orderBy("fetched_at", "load_id", "source_page", "name", "price")
    state = F.struct("name", "price")
    opening = seen.withColumn("_before", F.lag(state).over(in_order)).filter(~F.col("_before").eqNullSafe(state))
    return opening.select(
        "appid", F.row_number().over(in_order).alias("version"), "name", "price", F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(in_order).alias("valid_to"), "load_id", "source_page")
