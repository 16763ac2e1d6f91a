import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from shoal.llm.batches import (
    encode_binary_column,
    slice_by_weight,
    decode_binary_column,
    split_words,
    rebatch_by_group,
)


@given(st.lists(st.none() | st.text("ab é\t\n\v\f\r\x1c\xa0")))
def test_splits_words_on_ascii_whitespace_only(texts):
    dictionary, codes, offsets = split_words(
        pa.array(["skipped", *texts], pa.string())[1:]
    )
    actual = [
        dictionary.take(codes[start:stop]).to_pylist()
        for start, stop in zip(offsets, offsets[1:], strict=False)
    ]
    assert actual == [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]


def test_row_over_weight_limit_gets_separate_slice():
    slices = slice_by_weight(np.array([1, 2, 9, 0, 3, 1]), 3)
    assert [(part.start, part.stop) for part in slices] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]


def test_sliced_binary_column_round_trips():
    values, offsets = decode_binary_column(
        encode_binary_column(np.arange(6, dtype=np.uint16), np.array([0, 2, 2, 6]))[1:],
        np.uint16,
    )
    assert (values.tolist(), offsets.tolist()) == ([2, 3, 4, 5], [0, 0, 4])


def test_groups_are_not_split_at_batch_boundaries():
    keys = pa.record_batch({"key": [None, None, 1, 1, 1, 1, 1, 2]})
    rebatched = rebatch_by_group(
        [keys[:1], keys[1:3], keys[3:3], keys[3:6], keys[6:]], ["key"]
    )
    assert [size for _, offsets in rebatched for size in np.diff(offsets)] == [2, 5, 1]
