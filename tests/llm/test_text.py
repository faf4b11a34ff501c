import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cinecrate.llm import text

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="aAbÉ \n\t\u00a0x", max_size=30)), max_size=6))
def test_words_match_a_regular_expression(texts):
    words = [WORD.findall((t or "").translate(LOWER)) for t in texts]
    hashes, ranges = text.word_hashes(pa.array(texts, pa.string()))
    assert np.diff(ranges).tolist() == [len(w) for w in words]
    flat = [w for own in words for w in own]
    assert len(set(zip(flat, hashes.tolist()))) == len(set(flat)) == len(set(hashes.tolist()))


def test_long_texts_hash_alike_across_windows():
    words = [f"w{i % 977}" for i in range(400_000)] + ["y" * 1_500_000, "end"]
    long = " ".join(words)
    assert len(long) > 2 * text.WINDOW_BYTES
    hashes, ranges = text.word_hashes(pa.array(["w5 x", long, "end"]))
    assert np.diff(ranges).tolist() == [2, len(words), 1]
    assert hashes[0] == hashes[2 + 5] == hashes[2 + 5 + 977 * 300]
    assert hashes[-1] == hashes[-2]


def test_shingles_of_short_and_repeated_texts():
    sets = list(text.shingle_sets(pa.array([None, "", "a b", "b a", "A B", "a b c d e a b c d e", "a b c d e"])))
    assert [len(s) for s in sets] == [0, 0, 1, 1, 1, 5, 1]
    assert sets[2] == sets[4] and sets[2] != sets[3] and sets[6] in sets[5]
