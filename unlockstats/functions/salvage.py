"""Completing JSON objects that broke off in transit.

Only bodies that do not parse come here, so this helper sees few rows.
"""

from __future__ import annotations

import json
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Every object that was still open at the cut gets this member.
CUT = "__cut_here__"

_TOKEN = re.compile(r'"(?:[^"\\]|\\.)*("?)|[\[\]{}]', re.DOTALL)
# What may complete the last string, with or without a value after it, and what may complete anything else.
_STRING_ENDS = [end + '"' + value for end in ("", "\\", "0", "00", "000", "0000") for value in ("", ":0")]
_OTHER_ENDS = ["", "0", ":0", "null", *(word[k:] for word in ("true", "false", "null") for k in range(1, len(word)))]


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def completed(body: str) -> str | None:
    """The body with text added at its end that makes it a JSON object, or None if there is no such text."""
    opened, in_string = [], False
    for token in _TOKEN.finditer(body):
        first = token[0][0]
        if first in "[{":
            opened.append(first)
        elif first in "]}":
            if not opened:
                return None
            opened.pop()
        else:
            in_string = not token[1]
    if not body.lstrip(" \t\n\r").startswith("{") or not opened:
        return None
    closing = "".join("]" if one == "[" else f',"{CUT}":0}}' for one in reversed(opened))
    for end in _STRING_ENDS if in_string else _OTHER_ENDS:
        for rest in (closing, closing[1:]) if closing[0] == "," and not end else (closing,):  # after { or a comma none may follow
            try:
                json.loads(body + end + rest, parse_constant=_no_constant)
                return body + end + rest
            except ValueError:
                pass
    return None


def _complete(bodies: pd.Series) -> pd.Series:
    return pd.Series([None if body is None else completed(body) for body in bodies], dtype=object)


def completed_body(body: Column) -> Column:
    """:func:`completed` for a column of bodies."""
    return F.pandas_udf(_complete, "string")(body)


# Executors run this function without needing the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
