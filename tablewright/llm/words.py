"""Split batches of text into words, before each space that is followed by a visible character.

The pre-tokenization patterns of byte-level tokenizers always start a new token at these boundaries,
so words can be encoded independently and repeated words only need encoding once.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablewright.llm.batches import lengths_to_offsets

# Bytes that may start a whitespace character in UTF-8.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def split_into_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into words that concatenate back to it. Null or empty text has no words."""
    data, offsets = _to_utf8_buffers(texts.fill_null("").cast(pa.string()))
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[offsets] = is_boundary[_find_word_starts(data)] = True
    boundaries = np.flatnonzero(is_boundary)
    return pa.ListArray.from_arrays(
        np.searchsorted(boundaries, offsets), _from_utf8_buffers(data, boundaries)
    )


def join_into_runs(words: pa.Array, max_words: int) -> pa.Array:
    """Concatenate up to ``max_words`` adjacent words where re-splitting restores the boundaries."""
    data, offsets = _to_utf8_buffers(words)
    is_run_start = ~np.isin(offsets, _find_word_starts(data), kind="table")
    is_run_start[::max_words] = is_run_start[-1] = True
    return _from_utf8_buffers(data, offsets[is_run_start])


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    return spaces[~_MAY_START_SPACE[data[spaces + 1]]]


def _to_utf8_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``strings`` and their byte offsets."""
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(strings)], strings), "")[0]
    lengths = pc.binary_length(strings).to_numpy()
    return np.frombuffer(joined.as_buffer(), np.uint8), lengths_to_offsets(lengths)


def _from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)
