"""Watchlist parsing, rescue and schema inference against plain-Python versions."""

import json

from cardwatch.operators.bronze import bronze_watchlist
from cardwatch.operators.watchlist import json_type_name, watchlist_rescued_fields, watchlist_schema_inference
from cardwatch.schemas import WATCHLIST_FIELDS

# Made-up landing-file lines with the kinds of damage upstream files carry.
LINES = [
    '{"watchlist_id":"9000000000200804","watch_type":"card","status":"active","risk_level":"low",'
    '"action":"block","reason_code":"R1","reason_description":"d","reported_by":"issuer","country":null,'
    '"city":"Zürgrad","effective_from":"26-Feb-2026 00:00:00"}',
    '{"watchlist_id":9000000386101070,"Status":"x","note":"manual","meta":{"v":1,"src":"desk"},"risk_level":3}',
    '{"watchlist_id":"a","meta":{"v":2},"risk_level":"HIGH","case_ref":null}',
    '{"watchlist_id":"tkn1", "effective_from":"5-Jan-2026 00:00:00"',
    "[1, 2]",
    "   ",
    "",
]


def lines_df(spark):
    rows = [("/landing/f1.json", i + 1, line) for i, line in enumerate(LINES)]
    return spark.createDataFrame(rows, "source_file string, line_number int, line string")


def python_record(line):
    try:
        obj = json.loads(line)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def test_bronze_watchlist_against_python(spark):
    got = bronze_watchlist(lines_df(spark).select("source_file", "line")).collect()
    non_blank = [line for line in LINES if line.strip()]
    assert len(got) == len(non_blank)
    by_id = {r.watchlist_id: r for r in got if r.watchlist_id is not None}
    assert by_id["9000000386101070"].risk_level == "3"
    assert json.loads(by_id["9000000386101070"]._rescued_data) == {"Status": "x", "note": "manual",
                                                                    "meta": {"v": 1, "src": "desk"}}
    assert json.loads(by_id["a"]._rescued_data) == {"meta": {"v": 2}, "case_ref": None}
    assert by_id["9000000000200804"]._rescued_data is None and by_id["9000000000200804"].city == "Zürgrad"
    broken = [r for r in got if r.watchlist_id is None]
    assert len(broken) == 2 and all(r._rescued_data is None for r in broken)


def test_rescued_fields_against_python(spark):
    got = {(r.line_number, r.field_name): json.loads(r.field_value)
           for r in watchlist_rescued_fields(lines_df(spark)).collect()}
    expected = {}
    for i, line in enumerate(LINES):
        obj = python_record(line)
        for key, value in (obj or {}).items():
            if key not in WATCHLIST_FIELDS:
                expected[(i + 1, key)] = value
    assert got == expected


def python_type(values):
    values = [v for v in values if v is not None]
    if not values:
        return "string"
    if all(isinstance(v, bool) for v in values):
        return "boolean"
    if all(isinstance(v, int) and not isinstance(v, bool) for v in values):
        return "bigint"
    if all(isinstance(v, (int, float)) and not isinstance(v, bool) for v in values):
        return "double"
    if all(isinstance(v, dict) for v in values):
        keys = sorted({k for v in values for k in v})
        return "struct<" + ",".join(f"{k}:{python_type([v.get(k) for v in values])}" for k in keys) + ">"
    return "string"


def test_schema_inference_against_python(spark):
    extra = [
        '{"flag":true,"n":1,"x":1.5,"mixed":1,"arr":[1]}',
        '{"flag":false,"n":2,"x":2,"mixed":"one","arr":[2]}',
    ]
    lines = LINES + extra
    df = spark.createDataFrame([("/f", i, l) for i, l in enumerate(lines)], "source_file string, line_number int, line string")
    got = {r.field_name: r.field_type for r in watchlist_schema_inference(df).collect()}
    objects = [o for o in map(python_record, lines) if o is not None]
    expected = {k: python_type([o.get(k) for o in objects]) for k in {k for o in objects for k in o}}
    assert got == expected
    assert got["meta"] == "struct<src:string,v:bigint>" and got["Status"] == "string"


def test_json_type_names():
    assert json_type_name("OBJECT<b: DECIMAL(3,1), a: ARRAY<BIGINT>>") == "struct<a:string,b:double>"
    assert json_type_name("VARIANT") == "string"
    assert json_type_name("VOID") == "string"
    assert json_type_name("INT") == "bigint"


def test_numbers_keep_their_digits(spark):
    # made-up line for the test
    line = '{"watchlist_id":5.10,"risk_level":1e2,"action":"7.0, \\"x\\": 8.10","city":{"zip":1.50},"country":-0.0,"status":true}'
    row = bronze_watchlist(spark.createDataFrame([("/l/a.json", line)], "source_file string, line string")).first()
    assert (row.watchlist_id, row.risk_level, row.action, row.country, row.status) == ("5.10", "1e2", '7.0, "x": 8.10', "-0.0", "true")
    assert json.loads(row.city) == {"zip": 1.5}


def test_inferred_members_of_any_name(spark):
    # made-up lines for the test
    lines = ['{"m":{"x,y":1,"k: v":"a","a`b":true,"p":2,"<":{"c>d":1}},"n":1,"i":3}', '{"m":{"p":2.0},"n":2.0,"i":4,"t":"5.0"}']
    found = watchlist_schema_inference(spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], "source_file string, line_number int, line string"))
    assert {r.field_name: r.field_type for r in found.collect()} == {
        "m": "struct<<:struct<c>d:bigint>,a`b:boolean,k: v:string,p:double,x,y:bigint>", "n": "double", "i": "bigint", "t": "string",
    }
