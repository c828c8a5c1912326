import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from blockweir.llm.words import RollingHash, Words, slices_by_weight
from tests.llm.support import lower_ascii, split_words

TEXTS = st.lists(
    st.none()
    | st.text("aAbÉé\0 \x1c \t\n\v", max_size=60)
    | st.text("ab", max_size=40),
    max_size=6,
)


@given(TEXTS, st.booleans())
def test_words_and_fingerprints_match_regex_tokenization(texts, lower):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:], lower=lower)
    expected = [split_words(lower_ascii(text) if lower else text) for text in texts]
    all_words = [word for text in expected for word in text]
    assert words.counts.tolist() == [len(text) for text in expected]
    assert words.spellings(np.arange(len(all_words))) == all_words
    fingerprints = words.fingerprints().tolist()
    assert (
        len(set(all_words))
        == len(set(fingerprints))
        == len(set(zip(all_words, fingerprints)))
    )


@given(st.lists(st.sampled_from("xyz"), min_size=1, max_size=14))
def test_rolling_hashes_match_iff_spans_are_equal(letters):
    rolling_hash = RollingHash(Words(pa.array([" ".join(letters)])).fingerprints())
    starts, ends = np.triu_indices(len(letters) + 1)
    spans = [tuple(letters[start:end]) for start, end in zip(starts, ends)]
    hashes = rolling_hash.of(starts, ends)
    assert len(set(spans)) == len(set(hashes)) == len(set(zip(spans, hashes)))


@given(st.lists(st.integers(0, 30)))
def test_slices_cover_all_items_and_split_at_weight_limit(weights):
    parts = [weights[part] for part in slices_by_weight(np.array(weights), 10)]
    assert [weight for part in parts for weight in part] == weights
    assert all(part and sum(part[:-1]) < 10 for part in parts)
