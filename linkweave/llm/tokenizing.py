"""Encode batches of text as token ids with a pretrained tokenizer from ``tokenizers``."""

from __future__ import annotations

import os
from array import array
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from linkweave.llm.arrays import lengths_to_offsets, flatten_bytes

TOKENIZER_DIR = "TOKENIZER_DIR"
TOKEN_ID_DTYPE = np.dtype("<u4")
# Bytes of text per batch: large enough for words to repeat, small enough to fit in memory.
BATCH_BYTES = 2 << 20

_WORD_CACHE_SIZE = 750_000
_PROBE_TEXT = " It's 10  o'clock,\tand\r\nall \x0b\x0c is well. \n"


def tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path to ``filename`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(TOKENIZER_DIR)
    if not folder:
        raise ValueError(
            f"pass the folder that holds {filename}, or set {TOKENIZER_DIR}"
        )
    return os.path.join(folder, filename)


class Encoder:
    """Encodes texts as token ids, appending ``end_id`` to each text.

    If the tokenizer discards whitespace, texts are encoded word by word and each distinct word is
    encoded only once. Broadcast the encoder so that workers reuse its word cache across tasks.
    With ``plain_special_tokens``, special token strings in the input are encoded as ordinary text.
    """

    def __init__(
        self, path: str, end_id: int, plain_special_tokens: bool = False
    ) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._plain_special_tokens = plain_special_tokens
        self._known: dict[str, bytes] = {}
        self._by_words = self._encode([_PROBE_TEXT]) == [
            b"".join(self._encode(_PROBE_TEXT.split()))
        ]

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. Null text is treated as empty."""
        texts = texts.fill_null("")
        if self._by_words:
            words = pc.ascii_split_whitespace(texts)
            dict_array = words.flatten().dictionary_encode()
            encoded = self._encode_words(dict_array.dictionary.to_numpy(False).tolist())
            data, offsets = flatten_bytes(
                pa.array(encoded, pa.large_binary()).take(dict_array.indices)
            )
            offsets = offsets[lengths_to_offsets(words.value_lengths().to_numpy())]
        else:
            data, offsets = flatten_bytes(
                pa.array(self._encode(texts.to_pylist()), pa.large_binary())
            )
        offsets = offsets // TOKEN_ID_DTYPE.itemsize
        ids = np.insert(data.view(TOKEN_ID_DTYPE), offsets[1:], self._end_id)
        return ids, offsets + np.arange(len(offsets))

    def _encode(self, texts: list[str]) -> list[bytes]:
        # Reapply this setting because it is lost when the tokenizer is serialized to a worker.
        self._tokenizer.encode_special_tokens = self._plain_special_tokens
        encode = self._tokenizer.encode
        return [
            array("I", encode(text, add_special_tokens=False).ids).tobytes()
            for text in texts
        ]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        cached_ids = list(map(self._known.get, words))
        cache_misses = [word for word, ids in zip(words, cached_ids) if ids is None]
        new_entries = dict(zip(cache_misses, self._encode(cache_misses)))
        self._known.update(
            islice(new_entries.items(), _WORD_CACHE_SIZE - len(self._known))
        )
        return [
            new_entries[word] if ids is None else ids
            for word, ids in zip(words, cached_ids)
        ]
