"""Test that slicing a batch does not change the results. All texts are synthetic."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc

from chattermap.llm import arrays
from chattermap.llm.text_model import text_features
from tests.llm.examples import LONG_TEXT, prose


def test_map_slices_keeps_texts_intact_and_matches_unsliced_features():
    texts = pa.array(["", LONG_TEXT * 6, *[prose(1), LONG_TEXT, ""] * 8])
    slice_sizes = []

    def compute_features(batch: pa.Array) -> pa.Array:
        slice_sizes.append(len(batch))
        return pa.array(
            text_features(batch, arrays.split_words(batch)).round(2).tolist()
        )

    sliced_features = arrays.map_slices(compute_features, texts)
    assert len(slice_sizes) > 2 and sum(slice_sizes) == len(texts)
    assert sliced_features.equals(compute_features(texts))


def test_map_slices_handles_empty_batch():
    assert len(arrays.map_slices(pc.binary_length, pa.array([], pa.string()))) == 0
