"""Batch encoding with a Hugging Face `tokenizers` file.

Texts are split at word boundaries that no token spans. This keeps tokenizer inputs short, and lets each worker encode
a repeated piece once and cache the result.
"""

import os
import re
import string
from array import array
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from farelake.llm.texts import (
    Texts,
    chunk_ranges,
    lengths_to_offsets,
    segment_sums,
    unpack_binary,
)
from farelake.llm.words import is_space

# Larger batches have a smaller fraction of distinct pieces, but a batch needs 20 times its size in memory.
BATCH_BYTES = 2 * 2**20

_CALL_BYTES = 2**12
_REMEMBERED_BYTES = 32 * 2**20
_MAX_CACHED_BATCHES = 256
_ENCODED_SCHEMA = pa.schema({"piece": pa.large_binary(), "ids": pa.large_binary()})

_ASCII_LETTER_MASK = bytes(chr(byte) in string.ascii_letters for byte in range(256))
# A space or newline followed by visible characters without combining marks. These pieces are safe to concatenate.
_PLAIN_WORD = re.compile(rb"[ \n][!-~\x80-\xbf\xc3-\xcb]+")

# Covers word-boundary edge cases, to detect whether splitting a text changes its token ids.
_PROBE_TEXT = "It's 12  o'clock,\n\nsaid Zoë.\r\n  x = self.name,y; \t\n(ΟΣ)  \u0301e in the\nend... \n"


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path to a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


class Encoder:
    """Caching encoder whose ids match encoding each full text, without added special tokens, truncation or padding.

    Splitting is disabled for tokenizers whose tokens span word boundaries. Invalid UTF-8 bytes are decoded as the
    replacement character.
    """

    def __init__(self, definition: str):
        # Spark allocates one core per task; `tokenizers` would otherwise start a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Cache pieces in Arrow, which uses a quarter of the memory of a Python dict and releases it afterwards.
        self._remembered = _ENCODED_SCHEMA.empty_table()
        self.may_cut = True
        if not self._agrees_with_library():
            self._remembered = _ENCODED_SCHEMA.empty_table()
            self.may_cut = False

    def id_limit(self) -> int:
        """Return the largest token id plus one."""
        return max(self._tokenizer.get_vocab().values()) + 1

    def count(self, texts: Texts) -> np.ndarray:
        """Count the tokens in each text without materialising its full id sequence."""
        ids, piece_indices, piece_offsets = self._encode_pieces(texts)
        lengths = np.diff(unpack_binary(ids, np.uint32)[1])
        return segment_sums(lengths[piece_indices.to_numpy()], piece_offsets)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        ids, piece_indices, piece_offsets = self._encode_pieces(texts)
        flat_ids, offsets = unpack_binary(ids.take(piece_indices), np.uint32)
        return flat_ids, offsets[piece_offsets]

    def _encode_pieces(self, texts: Texts) -> tuple[pa.Array, pa.Array, np.ndarray]:
        """Return packed ids per distinct piece, the pieces' dictionary indices, and text offsets into those indices."""
        bounds = safe_boundaries(texts) if self.may_cut else texts.offsets
        piece_offsets = (
            np.searchsorted(bounds, texts.offsets)
            if self.may_cut
            else np.arange(len(bounds))
        )
        pieces = Texts(texts.data, bounds).to_arrow().dictionary_encode()
        return self._look_up(pieces.dictionary), pieces.indices, piece_offsets

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        cache_hits = self._remembered.filter(
            pc.is_in(self._remembered["piece"], pieces)
        )
        words, other_pieces = [], []
        for piece in pieces.filter(
            pc.invert(pc.is_in(pieces, cache_hits["piece"]))
        ).to_numpy(zero_copy_only=False):
            (
                words if self.may_cut and _PLAIN_WORD.fullmatch(piece) else other_pieces
            ).append(piece)
        ids = _encode_in_chunks(words, self._encode_joined) + _encode_in_chunks(
            other_pieces, self._encode_each
        )
        new_entries = pa.table(
            {"piece": words + other_pieces, "ids": ids}, schema=_ENCODED_SCHEMA
        )
        batch_entries = pa.concat_tables([cache_hits, new_entries]).combine_chunks()
        updated_cache = pa.concat_tables([self._remembered, new_entries])
        is_full = (
            updated_cache.nbytes > _REMEMBERED_BYTES
            or updated_cache["piece"].num_chunks > _MAX_CACHED_BATCHES
        )
        self._remembered = batch_entries if is_full else updated_cache
        return (
            batch_entries["ids"]
            .combine_chunks()
            .take(pc.index_in(pieces, batch_entries["piece"]))
        )

    def _encode_each(self, pieces: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encodings]

    def _encode_joined(self, words: list[str]) -> list[bytes]:
        """Encode `words` as one string and split the ids by word, as per-text overhead exceeds the cost of a word."""
        (encoding,) = self._tokenizer.encode_batch(
            ["".join(words)], add_special_tokens=False
        )
        bounds = np.searchsorted(
            [start for start, _ in encoding.offsets],
            lengths_to_offsets(list(map(len, words))),
        )
        ids = array("I", encoding.ids).tobytes()
        return [ids[start:end] for start, end in pairwise((4 * bounds).tolist())]

    def _agrees_with_library(self) -> bool:
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " a ".join([_PROBE_TEXT, *added_tokens, "z"])
        ids, _ = self.encode(Texts.of(pa.array([probe])))
        return [ids.tobytes()] == self._encode_each([probe])


class BroadcastEncoder:
    """Broadcasts a tokenizer definition to the executors. Only the driver needs access to the file."""

    def __init__(self, spark: SparkSession, path: str):
        self._shared = spark.sparkContext.broadcast(
            {"definition": Path(path).read_text(encoding="utf-8")}
        )

    def get(self) -> Encoder:
        """Return this process's encoder. Workers reuse broadcast values across tasks, so its cache persists too."""
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"])
        return state["encoder"]


def safe_boundaries(texts: Texts) -> np.ndarray:
    """Return split offsets: text boundaries, ASCII whitespace after a visible character, and `.`/`,` after a letter."""
    data = texts.data
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space(data[1:]) & (data[:-1] > ord(" "))
    # Non-ASCII whitespace starts with one of these lead bytes, and a run of whitespace must not be split.
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    is_letter = np.frombuffer(data.tobytes().translate(_ASCII_LETTER_MASK), bool)
    is_boundary[1:-1] |= ((data[1:] == ord(".")) | (data[1:] == ord(","))) & is_letter[
        :-1
    ]
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def _encode_in_chunks(
    pieces: list[bytes], encode_fn: Callable[[list[str]], list[bytes]]
) -> list[bytes]:
    ids = []
    for start, end in chunk_ranges(
        lengths_to_offsets(list(map(len, pieces))), _CALL_BYTES
    ):
        ids += encode_fn(
            [piece.decode("utf-8", "replace") for piece in pieces[start:end]]
        )
    return ids
