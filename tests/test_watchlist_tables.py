"""Watchlist operators over the real watchlist lines, against plain-Python parsing."""

import json

import pytest

from cardwatch.plans import jobs
from cardwatch.schemas import WATCHLIST_FIELDS
from test_watchlist import python_type


def _text(value):
    if value is None:
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (dict, list)):
        return json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    return json.dumps(value)


def _object(line):
    try:
        obj = json.loads(line)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


@pytest.fixture(params=["sf0.01", "sf0.1", "odd"])
def tables(request, data_root):
    import os

    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_bronze_watchlist_matches_python(spark, tables):
    lines = jobs.Layers(spark, tables).watchlist_lines.collect()
    expected = []
    for r in lines:
        if r.line is None or not r.line.strip():
            continue
        obj = _object(r.line)
        fields = tuple(_text(obj.get(f)) if obj is not None else None for f in WATCHLIST_FIELDS)
        extra = {k: v for k, v in obj.items() if k not in WATCHLIST_FIELDS} if obj is not None else {}
        expected.append(fields + (json.dumps(extra, sort_keys=True) if extra else None, r.source_file))
    got = [
        tuple(getattr(r, f) for f in WATCHLIST_FIELDS)
        + (json.dumps(json.loads(r._rescued_data), sort_keys=True) if r._rescued_data else None, r.source_file)
        for r in jobs.bronze_watchlist(spark, tables).collect()
    ]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_rescued_fields_and_inference_match_python(spark, tables):
    lines = jobs.Layers(spark, tables).watchlist_lines.collect()
    objects = [(r, _object(r.line)) for r in lines if r.line is not None]
    expected = sorted(
        (r.source_file, r.line_number, k, json.dumps(v, sort_keys=True))
        for r, obj in objects
        if obj is not None
        for k, v in obj.items()
        if k not in WATCHLIST_FIELDS
    )
    got = sorted(
        (r.source_file, r.line_number, r.field_name, json.dumps(json.loads(r.field_value), sort_keys=True))
        for r in jobs.watchlist_rescued_fields(spark, tables).collect()
    )
    assert got == expected

    dicts = [obj for _, obj in objects if obj is not None]
    keys = {k for obj in dicts for k in obj}
    inferred = {r.field_name: r.field_type for r in jobs.watchlist_schema_inference(spark, tables).collect()}
    assert inferred == {k: python_type([obj.get(k) for obj in dicts]) for k in keys}
