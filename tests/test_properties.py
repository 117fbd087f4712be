"""Property tests: the silver choice equals a brute-force choice, whatever the
line order, partitioning or repeats (inputs are generated, made up for the test)."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.plans import bronze, silver
from orderlake.sources.tables import ORDER_COLUMNS

# Small alphabets force ties, tokens and odd timestamps.
TEXT = st.sampled_from([None, "", "NA", " NA", "a", "b", "B", "bad", "2018-01-01 10:00:00", "2018-01-01 9:00:00",
                        "2017-12-31 23:59:59", "2018-02-30 00:00:00", "2018-01-01T10:00"])
LINE = st.tuples(st.sampled_from([None, "o1", "o2", "o3", "NA"]), *([TEXT] * 7), st.sampled_from(["f1.csv", "f2.csv"]))


def _missing(v):
    from orderlake.functions.text import MISSING_TOKENS

    return None if v is None or v in MISSING_TOKENS else v


def _brute_force(lines):
    """The preferred line per order id: greatest purchase text (NULL lowest), then
    the smallest other fields (NULL last)."""
    best = {}
    for ln in lines:
        row = tuple(_missing(v) for v in ln[:8]) + (ln[8],)
        if row[0] is None:
            continue

        def key(r):
            head = (r[3] is not None, r[3] or "")
            tail = tuple((v is None, v or "") for v in (r[1], r[2], r[4], r[5], r[6], r[7], r[8]))
            return head, tail

        cur = best.get(row[0])
        if cur is None:
            best[row[0]] = row
            continue
        (ch, ct), (nh, nt) = key(cur), key(row)
        if nh > ch or (nh == ch and nt < ct):
            best[row[0]] = row
    return best


@settings(max_examples=15, deadline=None)
@given(st.lists(LINE, min_size=1, max_size=25), st.integers(min_value=1, max_value=6), st.integers(0, 10))
def test_silver_order_choice_matches_brute_force(spark, lines, parts, seed):
    rnd = random.Random(seed)
    shuffled = list(lines) + rnd.sample(lines, k=min(3, len(lines)))
    rnd.shuffle(shuffled)
    rows = [(*ln, i + 1) for i, ln in enumerate(shuffled)]
    schema = ", ".join(f"{c} string" for c in ORDER_COLUMNS) + ", source_file string, line_no long"
    df = spark.createDataFrame(rows, schema).repartition(parts)
    got = {r.order_id: r for r in silver.build_silver_orders(bronze.build_bronze_orders(df)).collect()}
    expected = _brute_force(lines)
    assert set(got) == set(expected)
    for k, row in expected.items():
        g = got[k]
        assert (g.customer_id, g._ingestion_source_file) == (row[1], row[8])
        assert g.order_status == (row[2].strip().lower() if row[2] is not None else None)


def _py_timestamp(text):
    """The timestamp rule written with the Python standard library."""
    import datetime as dt
    import re

    if text is None:
        return None
    from orderlake.functions.text import TRIM_CHARS

    t = text.strip(TRIM_CHARS)
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?", t, flags=re.ASCII)
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0), int((frac or "0").ljust(6, "0")))
    except ValueError:
        return None


CASES = [
    "2018-01-01 10:00:00", "2018-01-01T10:00", "2018-01-01", " 2018-01-01 10:00:00\t", "2018-01-01 10:00:00.123",
    "2018-01-01 10:00:00.1234567", "2018-02-29 00:00:00", "2016-02-29 00:00:00", "2018-13-01 00:00:00",
    "2018-01-01 24:00:00", "2018-01-01 23:60:00", "2018-01-01 23:59:60", "31/12/2017 10:00", "2018-1-1", "2018",
    "bad", "", "2018-01-01 10:00:00Z", "2018-01-01  10:00:00", " 2018-01-01", "2018-01-01\u3000", "2018-01-01\u00a0", "0000-00-00 00:00:00",
]


def test_timestamp_rule_matches_python(spark):
    from orderlake.functions.casts import parse_timestamp

    df = spark.createDataFrame([(c,) for c in CASES], "t string")
    got = {r.t: r.ts for r in df.select("t", parse_timestamp("t").alias("ts")).collect()}
    for c in CASES:
        assert got[c] == _py_timestamp(c), c


def test_text_of_the_right_shape_is_cast_without_trimming(spark):
    from orderlake.functions.casts import parse_double

    df = spark.createDataFrame([("1.5",), ("\t1.5\u2003",), ("1,5",), ("\u00a01.5",), (None,)], "t string")
    parsed = df.select(parse_double("t").alias("v"))
    assert [r.v for r in parsed.collect()] == [1.5, 1.5, None, None, None]
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert "RLIKE(t#" in plan
