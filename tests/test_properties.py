"""Property checks of the small helpers the report parameters go through."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.functions.columns import parse_id_list, text_equals

ids = st.lists(st.integers(min_value=0, max_value=10 ** 12), max_size=8)


@given(ids, st.lists(st.sampled_from(["", " ", "  "]), max_size=8))
def test_id_lists_ignore_spaces_empty_tokens_and_repeats(values, pads):
    tokens = [f"{pads[i % len(pads)] if pads else ''}{v}" for i, v in enumerate(values)]
    text = ",".join(tokens + ["", " "])
    assert parse_id_list(text) == list(dict.fromkeys(values))


# made-up item ids with leading and trailing blanks and mixed case
item_ids = st.text(alphabet="aAbB -1", min_size=0, max_size=6)


@settings(max_examples=25, deadline=None)
@given(st.lists(item_ids, min_size=1, max_size=6), item_ids)
def test_text_match_is_case_and_trailing_space_insensitive(spark, stored, wanted):
    df = spark.createDataFrame([(s,) for s in stored], "s string")
    got = sorted(r.s for r in df.where(text_equals("s", wanted)).collect())
    expected = sorted(s for s in stored if s.rstrip(" ").upper() == wanted.rstrip(" ").upper())
    assert got == expected
