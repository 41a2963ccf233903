"""One bronze catalog table whose columns grow and widen as crawls bring new fields or types.

Values are stored as text, one column per payload field and one part per crawl, so
a new field only adds a column and a wider type rewrites nothing.  What every crawl
held of each field is kept too; it gives the types as of any crawl, and the view
``catalog_entries`` shows all entries with the newest ones.
"""

from __future__ import annotations

import re
import zlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unlockstats import settings as S
from unlockstats.functions import payloads as P
from unlockstats.operators import catalog
from unlockstats.session import written_once
from unlockstats.sources.storage import Lakehouse

TEXTS, FIELDS, VIEW = "catalog_texts", "catalog_fields", "catalog_entries"
OWN = ("load_id", "source_page", "appid")  # named by the crawl and the page's key, whatever the payload says


def _fields(entries: DataFrame) -> DataFrame:
    """Every payload field of every entry, with its value."""
    fields = entries.select("load_id", F.explode(F.try_variant_get("payload", F.lit("$"), "map<string,variant>")).alias("field", "value"))
    return fields.where(~F.col("field").isin(*OWN) & (P.json_type(F.col("value")) != "VOID"))


def field_counts(entries: DataFrame) -> DataFrame:
    """Per field: entries with a value, and how many of these are no integer or no number."""
    value = F.col("value")
    return _fields(entries).groupBy("field").agg(
        F.count(F.lit(1)).alias("filled"), F.count(F.when(P.strict_integer(value).isNull(), 1)).alias("not_integer"),
        F.count(F.when(P.loose_double(value).isNull(), 1)).alias("not_number"))


def field_types(counts: DataFrame) -> DataFrame:
    """Each field's narrowest type over all given crawls, and its filled entries."""
    total = counts.groupBy("field").agg(*[F.sum(c).alias(c) for c in ("filled", "not_integer", "not_number")])
    kind = F.when(F.col("not_integer") == 0, "bigint").when(F.col("not_number") == 0, "double").otherwise("string")
    return total.select("field", kind.alias("type"), "filled")


def column_name(field: str, others: set[str]) -> str:
    """A field's column: its own name, or a name with a checksum where Spark could not tell it from another column."""
    plain = re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", field) and field.lower() not in others
    return field if plain else f"field_{zlib.crc32(field.encode()):08x}"


def _columns(fields: list[str]) -> dict[str, str]:
    """Columns of fields in the order in which they appeared."""
    columns, taken = {}, set(OWN)
    for field in fields:
        columns[field] = column_name(field, taken)
        taken.add(columns[field].lower())
    return columns


def add_crawl(lake: Lakehouse, entries: DataFrame, load_id: int) -> None:
    """Store one crawl's entries (``load_id, source_page, appid, payload``), with columns for its new fields."""
    entries = entries.where(F.col("load_id") == load_id)
    lake.replace_part(field_counts(entries), S.BRONZE, FIELDS, "load_id", load_id)
    counts = lake.read(S.BRONZE, FIELDS)
    # A row per payload field, of which there are few.
    seen = counts.groupBy("field").agg(F.min("load_id").alias("since")).orderBy("since", "field").collect()
    columns = _columns([r.field for r in seen])
    values = F.try_variant_get("payload", F.lit("$"), "map<string,variant>")
    texts = entries.select("source_page", "appid", values.alias("_values")).select(
        "source_page", "appid", *[P.text_value(F.try_element_at("_values", F.lit(field))).alias(c) for field, c in columns.items()])
    lake.add_columns(S.BRONZE, TEXTS, texts)
    lake.replace_part(texts, S.BRONZE, TEXTS, "load_id", load_id)
    types = {r.field: r.type for r in field_types(counts).collect()}
    typed = ", ".join(f"TRY_CAST(TRIM(`{c}`) AS {types[f].upper()}) AS `{c}`" if types[f] != "string" else f"`{c}`" for f, c in columns.items())
    lake.spark.sql(f"CREATE OR REPLACE VIEW {lake.table_name(S.BRONZE, VIEW)} AS "
                   f"SELECT load_id, source_page, appid{', ' + typed if typed else ''} FROM {lake.table_name(S.BRONZE, TEXTS)}")


def grow_catalog_table(lake: Lakehouse, pages: DataFrame) -> DataFrame:
    """Store all crawls in order; per crawl, every field that has a column by then, with its type and filled entries."""
    lake.create_layers(S.BRONZE)
    entries = written_once(catalog.catalog_entries(pages).select("load_id", "source_page", "appid", "payload"), "catalog-payloads")
    crawls = pages.select("load_id").distinct()
    for crawl in crawls.orderBy("load_id").collect():
        add_crawl(lake, entries, crawl.load_id)
    return field_history(lake.read(S.BRONZE, FIELDS), crawls)


def field_history(counts: DataFrame, crawls: DataFrame) -> DataFrame:
    """The fields' types and filled entries as of each crawl."""
    later = F.broadcast(crawls.select(F.col("load_id").alias("as_of")))  # one row per crawl
    known = counts.join(later, F.col("load_id") <= F.col("as_of")).withColumn("field", F.struct("as_of", "field"))
    return field_types(known.drop("as_of")).select(F.col("field.as_of").alias("load_id"), F.col("field.field").alias("field"), "type", "filled")
