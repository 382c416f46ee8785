"""Exact SentencePiece encoding of merge-type (BPE) models, and decoding.

Merging pair by pair gives one definite division of a string. That division is
the only one in which each two neighbouring pieces, when their joined text is
merged anew, come out as the same two pieces. So the encoder walks through the
string with the longest piece at each position, checks only the pair it makes
with the piece before, tries shorter pieces when they don't fit, steps back
when none does, and marks positions that cannot be continued.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
#: Pieces hold spaces only at their start and no line ends, so a text can be cut there.
PART = re.compile(f"\n|{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+")
CACHED_PARTS, CACHED_PAIRS, LONGEST_CACHED = 300_000, 250_000, 40
NONE = -1


class _PartIds(dict):
    """Ids of a part as 32-bit numbers, encoded on first use."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, part: str) -> bytes:
        ids = array("I", self.encode(part)).tobytes()
        if len(part) <= LONGEST_CACHED:
            if len(self) >= CACHED_PARTS:
                self.clear()
            self[part] = ids
        return ids


class PieceModel:
    """A BPE model with byte fallback, identity normalisation and a space put before the text."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        pieces = [model.id_to_piece(i) for i in ids]
        self.end_id = model.eos_id()
        self.byte_ids = {int(pieces[i][3:5], 16): i for i in ids if model.is_byte(i)}
        special = {i for i in ids if model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        self.ids = {pieces[i]: i for i in ids if i not in special}
        self.pieces, self.scores = pieces, [model.get_score(i) for i in ids]
        self.lengths = list(map(len, pieces))
        self.surfaces = [pieces[i].replace(SPACE, " ").encode() if i not in special else b"" for i in ids]
        for byte, i in self.byte_ids.items():
            self.surfaces[i] = bytes([byte])
        self.shorter = [next((self.ids[p[:n]] for n in range(len(p) - 1, 0, -1) if p[:n] in self.ids), NONE) for p in pieces]
        self.matches = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.matches.add_word(piece, i)
        self.matches.make_automaton()
        self._fits: dict[int, bool] = {}
        self._parts = _PartIds(self.encode_part)

    def merge(self, text: str) -> list[str]:
        """Merge neighbours, best score first and leftmost among equals."""
        parts = list(text)
        while True:
            best, at = None, NONE
            for i in range(len(parts) - 1):
                merged = self.ids.get(parts[i] + parts[i + 1])
                if merged is not None and (best is None or self.scores[merged] > best):
                    best, at = self.scores[merged], i
            if best is None:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def fits(self, last: int, piece: int) -> bool:
        """Whether merging anew keeps ``piece`` and the border to the piece before."""
        own = self.pieces[piece]
        pair = [own] if last == NONE else [self.pieces[last], own]
        known = self.merge("".join(pair)) == pair
        if len(self._fits) >= CACHED_PAIRS:
            self._fits.clear()
        self._fits[last << 20 | piece] = known
        return known

    def _walk(self, longest: list[int], start: int, stop: int) -> list[int]:
        """The pieces between two positions, all of whose characters are in the vocabulary."""
        lengths, shorter, known = self.lengths, self.shorter, self._fits
        found: list[int] = []
        last = NONE
        open_at = bytearray(b"\1") * (stop - start + 1)
        at, piece = start, longest[start]
        while at < stop:
            while piece != NONE:
                end = at + lengths[piece]
                if open_at[end - start]:
                    fits = known.get(last << 20 | piece)
                    if self.fits(last, piece) if fits is None else fits:
                        break
                piece = shorter[piece]
            if piece != NONE:
                found.append(piece)
                last, at = piece, end
                piece = longest[at] if at < stop else NONE
            else:
                open_at[at - start] = 0
                piece = found.pop()
                at -= lengths[piece]
                last = found[-1] if found else NONE
        return found

    def encode_part(self, part: str) -> list[int]:
        longest, lengths = [NONE] * len(part), self.lengths
        for end, piece in self.matches.iter(part):  # by end, so the longest of a start comes last
            longest[end - lengths[piece] + 1] = piece
        if NONE not in longest:
            return self._walk(longest, 0, len(part))
        out, start = [], 0
        for i, char in enumerate(part):
            if char not in self.ids:
                if start < i:
                    out += self._walk(longest, start, i)
                out += [self.byte_ids[byte] for byte in char.encode()]
                start = i + 1
        if start < len(part):
            out += self._walk(longest, start, len(part))
        return out

    def encode(self, text: str) -> np.ndarray:
        """Ids of the whole text with the end id."""
        parts = PART.findall(SPACE + text.replace(" ", SPACE)) if text else []
        return np.frombuffer(b"".join(map(self._parts.__getitem__, parts)) + array("I", [self.end_id]).tobytes(), np.uint32)

    def decode(self, ids: list[int]) -> str:
        """The text of the ids, without the space put before it."""
        surfaces = self.surfaces
        return b"".join([surfaces[i] for i in ids]).decode(errors="replace").removeprefix(" ")


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    """The model of ``path``, loaded once per Python worker."""
    return PieceModel(path)


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``ids`` (with the end id) and ``decoded``, the text got back from the ids.

    A null text counts as empty and has the end id alone. Each row is encoded
    by itself, repeated ones alike; other columns are ignored.
    """
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, ids array<int>, decoded string"

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids = [model.encode(text.as_py() or "") for text in part["text"]]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(ends, np.concatenate(ids).astype(np.int32))
                texts = pa.array([model.decode(i.tolist()) for i in ids], pa.string())
                yield pa.RecordBatch.from_arrays([part["doc_id"], lists, texts], ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(encoded, schema)
