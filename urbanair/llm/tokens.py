"""Byte-level BPE ids of whole texts with the ``tokenizers`` library.

The tokenizer never joins the end of a word with a following space or newline.
So a text can be cut in front of each single space or newline, and each distinct
piece needs to be encoded only once per worker process. Texts with runs of white
space, where that does not hold, are encoded in one piece.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from urbanair.llm.batches import chunks, spans

# Distinct pieces that a worker keeps before it starts anew.
KNOWN_PIECES = 1_000_000
# Pieces are encoded together in texts of about this many bytes.
_JOINED_BYTES = 1 << 16
_CUT = "\0"
_SPACE = r"[\s\x0b\x{85}\pZ]"
# Texts that must not be cut: white space at the start or next to a cut, or the cut mark itself.
_UNCUT = rf"^{_SPACE}|[ \n]{_SPACE}|{_SPACE}[ \n]|\x00"


class TextEncoder:
    """Encodes Arrow arrays of texts; special tokens in a text are ordinary text."""

    def __init__(self, path: str, known_pieces: int = KNOWN_PIECES):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.known_pieces = known_pieces
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.width = np.zeros(max(vocabulary.values()) + 1, np.int64)  # bytes of each token
        for token, number in vocabulary.items():
            self.width[number] = len(token)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.starts, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces. Each is led by a space or newline, which gives a token of its own where we add it.

        White space alone would merge with what follows, so it is encoded by itself; an empty piece has no ids.
        """
        for piece in pieces:
            if not piece.strip():
                ids = self.tokenizer.encode(piece, add_special_tokens=False).ids if piece else []
                self._add([piece], np.array(ids, np.int32), np.array([0]), np.array([len(ids)]))
        pieces = [piece for piece in pieces if piece.strip()]
        if not pieces:
            return
        added = np.array([piece[:1] not in (" ", "\n") for piece in pieces])
        led = ["\n" + piece if new else piece for piece, new in zip(pieces, added)]
        ends = np.cumsum(pc.binary_length(pa.array(led, pa.string())).to_numpy())
        cuts = np.searchsorted(ends, np.arange(_JOINED_BYTES, ends[-1] + _JOINED_BYTES, _JOINED_BYTES), side="left") + 1
        cuts = np.unique(np.concatenate(([0], np.minimum(cuts, len(led)))))
        joined = ["".join(led[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
        encode = self.tokenizer.encode_batch_fast  # one text at a time: its results take much memory
        ids = np.concatenate([np.array(encode([text], add_special_tokens=False)[0].ids, np.int32) for text in joined])
        token_ends = np.cumsum(self.width[ids])
        last = np.searchsorted(token_ends, ends)
        if not np.array_equal(token_ends[last], ends):
            raise ValueError("the tokenizer joins words across white space; it is not byte-level BPE")
        first = np.concatenate(([0], last[:-1] + 1)) + added
        self._add(pieces, ids, first, last + 1 - first)

    def _add(self, pieces: list[str], ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> None:
        self.known.update(zip(pieces, range(len(self.starts), len(self.starts) + len(pieces))))
        self.starts = np.concatenate((self.starts, starts + len(self.ids)))
        self.sizes = np.concatenate((self.sizes, sizes))
        self.ids = np.concatenate((self.ids, ids))

    def _encode_cut(self, texts: pa.Array) -> list[np.ndarray]:
        for mark in (" ", "\n"):
            texts = pc.replace_substring(texts, mark, _CUT + mark)
        pieces = pc.split_pattern(texts, _CUT)
        coded = pieces.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > self.known_pieces:
            self._forget()
        new = [piece for piece in distinct if piece not in self.known]
        if new:
            self._learn(new)
        at = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        at = at[coded.indices.to_numpy()]
        ids = self.ids[spans(self.starts[at], self.sizes[at])]
        ends = np.concatenate(([0], np.cumsum(self.sizes[at])))[pieces.offsets.to_numpy()]
        return [ids[a:b] for a, b in zip(ends[:-1], ends[1:])]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text; a null or empty text has none."""
        found: list[np.ndarray] = []
        for _, part in chunks(texts):
            uncut = pc.match_substring_regex(part, _UNCUT)
            rows = self._encode_cut(pc.if_else(uncut, "", part))
            for row in np.flatnonzero(uncut.to_numpy(zero_copy_only=False)):
                whole = self.tokenizer.encode(part[row].as_py(), add_special_tokens=False)
                rows[row] = np.array(whole.ids, np.int32)
            found += rows
        pa.default_memory_pool().release_unused()
        return found


@functools.lru_cache(maxsize=1)
def text_encoder(path: str, known_pieces: int = KNOWN_PIECES) -> TextEncoder:
    """The process's encoder for a tokenizer file; Spark keeps its Python workers, and so what it knows."""
    return TextEncoder(path, known_pieces)
