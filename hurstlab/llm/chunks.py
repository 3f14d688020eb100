"""Cut texts into chunks that a tokenizer treats independently, and encode each different chunk once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from hurstlab.llm.words import BYTE_CLASS, LETTER, MARK, text_buffer

APOSTROPHE = 39


def chunks_of(texts: pa.Array, at_marks: bool = False) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Chunk codes in text order, the different chunks, and each text's bounds in the codes.

    A chunk starts at every space that follows something else than ASCII white space.  at_marks:
    also between an ASCII letter or digit and an ASCII punctuation character (but the apostrophe).
    """
    data, at = text_buffer(texts)
    if len(data) == 0:
        return np.zeros(0, np.int64), pa.array([], pa.string()), np.zeros(len(at), np.int64)
    cut = np.zeros(len(data), bool)
    white = BYTE_CLASS[data] == 0
    cut[1:] = (data[1:] == 32) & ~white[:-1]
    if at_marks:
        plain = data < 128
        kinds = np.where(plain & (data != APOSTROPHE), BYTE_CLASS[data], 0)
        cut[1:] |= (kinds[1:] != kinds[:-1]) & (kinds[1:] + kinds[:-1] == LETTER + MARK)
    cut[at[:-1][at[:-1] < len(data)]] = True
    starts = np.flatnonzero(cut)
    ends = np.append(starts, len(data)).astype(np.int32)
    coded = pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(data)).dictionary_encode()
    return coded.indices.to_numpy().astype(np.int64), coded.dictionary, np.searchsorted(starts, at)
