"""Token ids of whole Arrow batches with a ``tokenizers`` vocabulary file.

Text repeats its words, so a batch is cut into the vocabulary's own pieces, each distinct
piece is encoded once, and the ids of all documents are gathered from those by index. That
is exact only for vocabularies that drop white space, lower-case, and split by one pattern
into byte-level pieces, and for texts of common European letters and punctuation; all
else is encoded text by text by the library itself.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Distinct pieces whose ids one Python worker remembers (about 150 MB); then it starts anew.
REMEMBERED_PIECES = 1_000_000
#: Bytes of text encoded at once, which bounds a worker's arrays.
SLICE_BYTES = 4_000_000

#: A text with any other character may change under normalisation: the library encodes it.
_OTHER = r"[^\x{9}-\x{d}\x{20}-\x{7e}\x{a1}-\x{12f}\x{131}-\x{24f}\x{2010}-\x{2027}\x{2030}-\x{205e}\x{20ac}]"
_DROPS_SPACE = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary: itself
    where it is printable Latin-1, else the next free code point from 256 on."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b if b in own else next(spare)) for b in range(256)]


class BatchTokenizer:
    """Encodes arrays of texts; make one per Python worker (see :func:`tokenizer`)."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core
        self.library = Tokenizer.from_file(path)
        self.tokenize = self.library.model.tokenize
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        first, *rest = (spec.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
        self.by_piece = (
            (spec.get("normalizer") or {}).get("normalizers") == _DROPS_SPACE
            and first.get("type") == "Split" and first["pattern"] == {"Regex": _PIECES} and first.get("behavior") == "Removed" and first.get("invert")
            and len(rest) == 1 and rest[0]["type"] == "ByteLevel"
            and not rest[0]["add_prefix_space"] and not rest[0]["use_regex"]
            and spec.get("post_processor") is None
        )
        # Special tokens that stand in a text are one id each, which only the library tells.
        special = [re.escape(t.content) for t in self.library.get_added_tokens_decoder().values()]
        self.not_by_piece = "|".join([_OTHER, *(f"(?i:{t})" for t in special)])
        if self.by_piece:
            self.letters = _byte_letters()
            self.known: dict[str, bytes] = {"": b""}

    def _learn(self, piece: str) -> bytes:
        mapped = piece if piece.isascii() else "".join([self.letters[b] for b in piece.encode()])
        ids = self.known[piece] = array("I", [t.id for t in self.tokenize(mapped)]).tobytes()
        return ids

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        each = [self.library.encode(t, add_special_tokens=False).ids for t in texts.to_pylist()]
        flat = np.fromiter((i for x in each for i in x), "<u4")
        return flat, np.fromiter(map(len, each), np.int64, len(each))

    def _by_piece(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # White space becomes spaces, so that the line ends put around runs of symbols and
        # around digits are told from it: only there may an apostrophe start a contraction.
        parts = pc.replace_substring_regex(pc.utf8_lower(texts), r"[\x{9}-\x{d}]", " ")
        parts = pc.replace_substring_regex(parts, r"([^\x{20}\pL\pN]+)", "\n\\1\n")
        parts = pc.replace_substring_regex(parts, r"(\pN)", "\n\\1\n")
        parts = pc.replace_substring_regex(parts, r"\n'\n(s|t|re|ve|m|ll|d)", "\n'\\1\n")
        parts = pc.ascii_split_whitespace(parts)
        starts = parts.offsets.to_numpy().astype(np.int64)
        coded = parts.flatten().dictionary_encode()
        if len(self.known) > REMEMBERED_PIECES:
            self.known = {"": b""}
        known, learn = self.known, self._learn
        each = [known[p] if p in known else learn(p) for p in coded.dictionary.to_numpy(zero_copy_only=False)]
        flat = np.frombuffer(b"".join(each), "<u4")
        sizes = np.fromiter(map(len, each), np.int64, len(each)) // 4
        codes = coded.indices.to_numpy()
        lengths = sizes[codes]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        shift = (np.cumsum(sizes) - sizes)[codes] - ends[:-1]
        return flat[np.repeat(shift, lengths) + np.arange(ends[-1])], np.diff(ends[starts - starts[0]])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts one after another as uint32, offsets of each text's first id
        and the end). Null texts have no ids."""
        texts = pc.fill_null(texts, "")
        if not self.by_piece:
            ids, lengths = self._by_text(texts)
            return ids, np.concatenate([[0], np.cumsum(lengths)])
        other = pc.match_substring_regex(texts, self.not_by_piece).to_numpy(zero_copy_only=False)
        if not other.any():
            ids, lengths = self._by_piece(texts)
            return ids, np.concatenate([[0], np.cumsum(lengths)])
        lengths = np.zeros(len(texts), np.int64)
        some, lengths[~other] = self._by_piece(texts.filter(pa.array(~other)))
        rest, lengths[other] = self._by_text(texts.filter(pa.array(other)))
        ids = np.empty(lengths.sum(), "<u4")
        from_rest = np.repeat(other, lengths)
        ids[~from_rest], ids[from_rest] = some, rest
        return ids, np.concatenate([[0], np.cumsum(lengths)])


def default_vocabulary() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


_made: dict[str, BatchTokenizer] = {}


def tokenizer(path: str) -> BatchTokenizer:
    """This Python worker's tokenizer for ``path``, kept between batches and tasks."""
    if path not in _made:
        _made[path] = BatchTokenizer(path)
    return _made[path]


def encoded_slices(batch: pa.RecordBatch, column: str, path: str) -> Iterator[tuple]:
    """(rows, ids, offsets) for runs of whole rows of about SLICE_BYTES, so that a batch of
    long texts never needs more memory than its longest text plus one slice."""
    texts = batch.column(column)
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    group = np.cumsum(sizes) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(batch)]
    for lo, hi in zip(cuts, cuts[1:]):
        if hi > lo:
            rows = batch.slice(lo, hi - lo)
            yield rows, *tokenizer(path).encode(rows.column(column))
