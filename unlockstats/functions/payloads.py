"""Column expressions that read the stats service's JSON bodies.

All of them are built-in Spark expressions over the VARIANT type, so they
run inside whole-stage code generation with no Python in the loop.  Leaves
are inspected with ``schema_of_variant`` before they are cast, because a
plain cast would accept text where a number is required and the other way
round.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that holds an integer, with white space around it allowed.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
# Text that holds only an integer.
STRICT_INTEGER_TEXT = r"^[+-]?[0-9]+$"
# Text that reads as a decimal number (optional sign, fraction and exponent).
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

_NUMBER_TYPES = ("BIGINT", "DOUBLE")


# White space JSON allows around a value.
JSON_SPACE = " \t\n\r"


def _stripped(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def trimmed_body(body: Column) -> Column:
    """A body without the JSON white space around it."""
    return F.trim(body, F.lit(JSON_SPACE))


def json_value(body: Column) -> Column:
    """VARIANT of a body that is one well-formed JSON value, else null.

    The parser stops after the first value, so an object must also end with
    its closing brace (and an array with its bracket) to count as whole.
    """
    text = trimmed_body(body)
    whole = (F.when(text.startswith("{"), text.endswith("}"))
             .when(text.startswith("["), text.endswith("]"))
             .otherwise(F.lit(True)))
    return F.when(whole, F.try_parse_json(body))


def json_object(body: Column) -> Column:
    """VARIANT of a body that is one JSON object (white space around it allowed)."""
    text = trimmed_body(body)
    return F.when(text.startswith("{") & text.endswith("}"), F.try_parse_json(body))


def json_type(v: Column) -> Column:
    """Type name of a VARIANT leaf: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, VOID, ..."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    """True when the VARIANT holds a JSON object.

    Only objects cast to a struct; a struct of one variant field copies at
    most that field, where a cast to a map would copy the whole object.
    """
    return F.try_variant_get(v, "$", "struct<_:variant>").isNotNull()


def is_number(v: Column) -> Column:
    """True when the VARIANT holds a JSON number (integer, decimal or double)."""
    t = json_type(v)
    return t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL")


def integer_text(text: Column, pattern: str = INTEGER_TEXT) -> Column:
    """BIGINT of a text holding an integer, else null (also null when out of range)."""
    return F.when(text.rlike(pattern), _stripped(text).try_cast("bigint"))


def decimal_text(text: Column) -> Column:
    """DOUBLE of a text reading as a finite decimal number, else null."""
    value = _stripped(text).try_cast("double")
    finite = value.isNotNull() & (F.abs(value) < F.lit(float("inf")))
    return F.when(text.rlike(DECIMAL_TEXT) & finite, value)


def truncated_count(v: Column) -> Column:
    """Integer of a VARIANT number (a fraction truncated toward zero) or of integer text."""
    t = json_type(v)
    return (F.when(t == "BIGINT", F.try_variant_get(v, "$", "bigint"))
            .when(t.startswith("DECIMAL") | (t == "DOUBLE"), F.try_variant_get(v, "$", "bigint"))
            .when(t == "STRING", integer_text(F.try_variant_get(v, "$", "string"))))


def strict_integer(v: Column) -> Column:
    """Integer of a VARIANT that is a JSON integer or a text holding only an integer."""
    t = json_type(v)
    return (F.when(t == "BIGINT", F.try_variant_get(v, "$", "bigint"))
            .when(t == "STRING", integer_text(F.try_variant_get(v, "$", "string"), STRICT_INTEGER_TEXT)))


def loose_double(v: Column) -> Column:
    """DOUBLE of a VARIANT number or of text reading as a finite decimal, else null."""
    t = json_type(v)
    return (F.when(t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL"), F.try_variant_get(v, "$", "double"))
            .when(t == "STRING", decimal_text(F.try_variant_get(v, "$", "string"))))


def text_value(v: Column) -> Column:
    """A JSON string unescaped, any other non-null value as JSON text, null for JSON null."""
    return F.try_variant_get(v, "$", "string")


# --- player-count bodies -------------------------------------------------------

def player_count_value(status: Column, body: Column) -> Column:
    """The count a player lookup reports, or null when it reports none.

    ``response.player_count`` of a body that is valid JSON, for a status below
    400: a JSON integer as is, a fraction truncated toward zero, integer text
    as that integer.
    """
    count = truncated_count(F.try_variant_get(json_value(body), "$.response.player_count", "variant"))
    return F.when(status.isNotNull() & (status < 400), count)


# --- achievement bodies --------------------------------------------------------

# Elements are read with both fields as text: a JSON string as its content,
# a number as its digits, so one decimal check covers the number and text forms.
ELEMENT_TYPE = "array<struct<name:string,percent:string>>"


def percent_value(percent_text: Column) -> Column:
    """DOUBLE of an element's percent (read as text): a number or decimal text, else null.

    Booleans, objects and other text fail the decimal check.
    """
    return decimal_text(percent_text)


def achievement_ok(status: Column, parsed: Column) -> Column:
    """A lookup succeeded: status below 400 and a JSON object body whose
    ``achievementpercentages`` is absent or an object."""
    section = F.try_variant_get(parsed, "$.achievementpercentages", "variant")
    return (status.isNotNull() & (status < 400) & parsed.isNotNull()
            & (section.isNull() | is_object(section)))


def achievement_elements(parsed: Column) -> Column:
    """Non-null object elements of ``achievementpercentages.achievements``.

    Absent, null or non-array lists give an empty array; elements that are
    null or not objects are left out.
    """
    items = F.try_variant_get(parsed, "$.achievementpercentages.achievements", ELEMENT_TYPE)
    return F.filter(F.coalesce(items, F.array().cast(ELEMENT_TYPE)), lambda e: e.isNotNull())


def achievement_lookup(status: Column, parsed: Column) -> Column:
    """struct<ok boolean, elements array<struct<name, percent>>> of one lookup.

    ``parsed`` is the body as :func:`json_object` returns it; parse it once in
    a projection of its own so the two uses here share it.
    """
    ok = F.coalesce(achievement_ok(status, parsed), F.lit(False))
    return F.struct(ok.alias("ok"),
                    F.when(ok, achievement_elements(parsed))
                    .otherwise(F.array().cast(ELEMENT_TYPE)).alias("elements"))
