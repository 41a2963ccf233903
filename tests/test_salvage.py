"""Bodies cut at any place give exactly the elements that arrived whole."""

from __future__ import annotations

import json

import pytest

from unlockstats.functions.salvage import CUT, completed

# A made-up body with brackets, quotes and escapes inside names, nulls and nested values.
ELEMENTS = ['{"name":"a}]\\"{","percent":1.5}', "null", '{"name":"\\u00e9\\\\","percent":"2"}', "7", '{"percent":-1e2,"more":{"x":[true,{}]},"name":null}', "{}"]
BODY = ' {"first":[{"name":"no"}], "achievementpercentages" : {"achievements":[' + " , ".join(ELEMENTS) + "]}}"


def test_every_cut_keeps_the_whole_elements():
    ends, at = [], BODY.index("achievements\":[") + 15
    for element in ELEMENTS:
        at = BODY.index(element, at) + len(element)
        ends.append(at)
    for cut in range(BODY.index("{") + 1, len(BODY)):
        found = json.loads(completed(BODY[:cut])).get("achievementpercentages")
        items = (found.get("achievements") if isinstance(found, dict) else None) or []
        whole = [k for k, e in enumerate(items) if isinstance(e, dict) and CUT not in e]
        assert whole == [k for k, end in enumerate(ends) if end <= cut and ELEMENTS[k][0] == "{"], BODY[:cut]


@pytest.mark.parametrize("body", ["<html>", "[1,", '{"a":}', '{"a":1}}', '{"a" 1', "{'a':", '{"a":[1,]', '{"a":NaN,', "", "{} {", '{"a":tru,'])
def test_bodies_with_an_error_before_their_end_give_nothing(body):
    assert completed(body) is None
