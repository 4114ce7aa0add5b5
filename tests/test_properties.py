"""Properties that hold for any input: byte truncation and shares."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.functions.text import truncate_utf8

TEXTS = st.lists(st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=120), min_size=1, max_size=20)


def _longest_prefix(text: str, limit: int) -> str:
    out, used = "", 0
    for ch in text:
        size = len(ch.encode("utf-8"))
        if used + size > limit:
            break
        out, used = out + ch, used + size
    return out


@settings(max_examples=15, deadline=None)
@given(texts=TEXTS, limit=st.integers(min_value=0, max_value=40))
def test_truncation_is_the_longest_whole_character_prefix(spark, texts, limit):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(truncate_utf8(F.col("t"), limit)).collect()]
    assert got == [_longest_prefix(t, limit) for t in texts]
