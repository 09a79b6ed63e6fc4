import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tickwright.llm import byte_pairs

ENCODING = byte_pairs._encoding(byte_pairs.ranks_file())


@settings(max_examples=400, deadline=None)
@given(st.text(st.sampled_from(" \n\t \x1c\x85ab's'llé1९!?中😀"), max_size=60), st.integers(1, 9), st.integers(1, 8))
def test_halves_join_to_the_whole(text, part, window):
    ids = byte_pairs.encode(ENCODING.encode_ordinary, text, part, window)
    assert ids == ENCODING.encode_ordinary(text)
    assert byte_pairs.decode(ENCODING.decode_bytes, ids, part).decode() == text


@pytest.mark.parametrize("part", [50, byte_pairs.PART])
def test_round_trip(documents, part):
    texts = [None, "", "<|endoftext|> is text", "x" * 3000, " " * 3000, "It's 12 o'clock.  \n\n Naïve 中文 text " * 300]
    ranks = byte_pairs.ranks_file()
    rows = byte_pairs.with_decoded(byte_pairs.with_ids(documents(list(enumerate(texts))), ranks, part), ranks, part).collect()
    assert {r.doc_id: r.decoded.decode() for r in rows} == {i: t or "" for i, t in enumerate(texts)}
    assert all(r.ids == ENCODING.encode_ordinary(r.text or "") and r.size == 7 for r in rows)
