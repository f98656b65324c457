"""Properties on random inputs: JSON round trips, nesting versus joining."""

from __future__ import annotations

import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st

from roomledger.operators.relations import join_children, nest
from roomledger.sources.files import read_json, write_json

SCHEMA = "id bigint, name string, score double, tags array<string>"

text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12)
record = st.tuples(
    st.integers(min_value=-(2**63), max_value=2**63 - 1),
    st.one_of(st.none(), text),
    st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False, width=32)),
    st.one_of(st.none(), st.lists(st.one_of(st.none(), text), max_size=3)),
)


@settings(max_examples=8, deadline=None)
@given(st.lists(record, max_size=30), st.integers(min_value=1, max_value=4), st.booleans())
def test_json_written_then_read_is_unchanged(spark, rows, parts, ascii_only):
    df = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/j"
    write_json(df, out, ascii_only=ascii_only)
    back = read_json(spark, out, SCHEMA)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


keys = st.one_of(st.none(), st.integers(min_value=0, max_value=6))


@settings(max_examples=8, deadline=None)
@given(
    st.lists(st.integers(min_value=0, max_value=8), max_size=8, unique=True),
    st.lists(keys, max_size=25),
)
def test_exploded_nest_equals_inner_join(spark, parent_ids, child_keys):
    parents = spark.createDataFrame([(p,) for p in parent_ids], "pid bigint")
    children = spark.createDataFrame(
        [(i, k, i * 7 % 5) for i, k in enumerate(child_keys)], "cid bigint, fk bigint, seq bigint"
    )
    nested = nest(parents, children, "pid", "fk", "seq", ["cid"], "kids")
    exploded = sorted((r["pid"], r["cid"]) for r in nested.selectExpr("pid", "explode(kids) as k").select("pid", "k.cid").collect())
    joined = sorted((r["pid"], r["cid"]) for r in join_children(parents, children, "pid", "fk", "inner").collect())
    assert exploded == joined
    assert nested.count() == len(parent_ids)
    for r in nested.collect():
        seqs = [next(s for c, _, s in [(i, k, i * 7 % 5) for i, k in enumerate(child_keys)] if c == kid["cid"]) for kid in r["kids"]]
        assert seqs == sorted(seqs)
