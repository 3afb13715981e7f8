"""The Spark JSON typing agrees with a plain Python reading of every landed line."""

from __future__ import annotations

import json
import re

import pandas as pd
import pytest
from bistroflow.sources.profiles import PROFILE_FIELDS, read_profiles
from bistroflow.sources.tables import read_table
from tests.conftest import data_dir

WS = "".join(chr(c) for c in [*range(9, 14), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
INTEGER = re.compile(r"^[+-]?[0-9]+$")
LIMITS = {"bigint": 2**63, "int": 2**31}


def python_typing(payload):
    """Reference: strict json.loads, then the field rules one by one."""
    try:
        obj = json.loads(payload)
    except (TypeError, ValueError):
        return {f: None for f in PROFILE_FIELDS}, ["not_object"]
    if not isinstance(obj, dict):
        return {f: None for f in PROFILE_FIELDS}, ["not_object"]
    out, errors = {}, []
    for field, kind in PROFILE_FIELDS.items():
        value = obj.get(field)
        typed = None
        if value is not None:
            if kind == "string":
                typed = value if isinstance(value, str) else None
            elif isinstance(value, int) and not isinstance(value, bool):
                typed = value
            elif isinstance(value, str) and INTEGER.match(value.strip(WS)):
                typed = int(value.strip(WS))
            if typed is not None and kind != "string" and not -LIMITS[kind] <= typed < LIMITS[kind]:
                typed = None
            if typed is None:
                errors.append(f"bad_type:{field}")
        out[field] = typed
    return out, sorted(errors)


def _clean(value):
    if value is None or (isinstance(value, float) and pd.isna(value)):
        return None
    return int(value) if isinstance(value, float) else value


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_profile_lines_match_python(spark, folder):
    typed = read_profiles(read_table(spark, data_dir(folder), "profile_docs")).collect()
    assert typed
    for row in typed:
        expected, errors = python_typing(row["payload"])
        got = {f: _clean(row[f]) for f in PROFILE_FIELDS}
        assert (got, list(row["parse_errors"])) == (expected, errors), row["payload"]
