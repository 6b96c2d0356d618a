"""Top-level members of JSON-object text, for rescue columns and schema drift."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


_STRING = r'("(?:[^"\\]|\\.)*+")'
_FRACTION = r"-?[0-9]++(?:\.[0-9]++(?:[eE][+-]?[0-9]++)?|[eE][+-]?[0-9]++)"
_MARK = "\x01"  # JSON text cannot hold it unescaped


def numbers_as_text(json: Column) -> Column:
    """The JSON text with every number turned into a string of its digits as they were sent."""
    marked = F.regexp_replace(json, rf"{_STRING}|({_FRACTION}|-?[0-9]++)", f"$1{_MARK}$2{_MARK}")
    return F.replace(F.replace(marked, F.lit(_MARK * 2), F.lit("")), F.lit(_MARK), F.lit('"'))


def fractions_marked(json: Column) -> Column:
    """The JSON text with 0.5 for every number written with a point or exponent, so that 2.0 is not read as a whole number."""
    marked = F.regexp_replace(json, f"{_STRING}|{_FRACTION}", f"$1{_MARK}")
    return F.replace(F.replace(marked, F.lit('"' + _MARK), F.lit('"')), F.lit(_MARK), F.lit("0.5"))


def json_object_members(text: Column) -> Column:
    """``map<string, variant>`` of the members when the text is one JSON object, else NULL.

    The parser stops after the first value, so the text is read as the first of
    two array members: whatever follows the object breaks the pair.
    """
    pair = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]"))), "$", "array<variant>")
    return F.when((F.size(pair) == 2), F.try_variant_get(F.get(pair, F.lit(0)), "$", "map<string,variant>"))


def rescued_members(text: Column, declared: Iterable[str]) -> Column:
    """JSON text of the members whose key is not one of ``declared`` (case-sensitive).

    NULL when the text is not one JSON object or when every member is declared.
    """
    names = list(declared)
    extra = F.map_filter(json_object_members(text), lambda k, _v: ~k.isin(names))
    return F.when(F.size(extra) > 0, F.to_json(extra))
