"""Byte-pair encoding in fragments between certain cuts, and decoding."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aularisk.llm.hashing import PIECE, pieces, span_hashes

#: Fragments whose ids a worker keeps; beyond it the memory starts anew.
CACHE = 2_000_000


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte, and the byte.

    Printable Latin-1 characters stand for themselves, the other bytes for
    the characters from 256 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def vocabulary(path: str) -> tuple[dict[int, bytes], dict[str, int]]:
    """The bytes of every ordinary token by id, and the ids of added tokens by text."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    letters = _byte_letters()
    return ({i: bytes(letters[c] for c in token) for token, i in spec["model"]["vocab"].items()},
            {t["content"]: t["id"] for t in spec["added_tokens"]})


def certain_cuts(tokens: list[bytes]) -> np.ndarray:
    """A table of byte pairs between which a text may be cut before encoding.

    A merge joins bytes that stand side by side in some token, so none ever
    crosses a pair that no token holds.  Of those pairs the table keeps the
    ones where the split into words can't depend on the other side either: a
    blank after anything but a blank, a letter after a letter, and the places
    where a run of ASCII letters, digits or signs ends.  An apostrophe can
    belong to the letters after it.
    """
    def among(*codes: int) -> np.ndarray:
        out = np.zeros(256, bool)
        out[list(codes)] = True
        return out

    blank, plain = among(*b" \t\n\x0b\x0c\r"), among(*range(128))
    letter, digit = among(*range(65, 91), *range(97, 123)), among(*range(48, 58))
    sign = among(*range(33, 127)) & ~letter & ~digit
    cuts = np.outer(~blank, blank) | np.outer(letter, letter)
    cuts |= np.outer(letter, plain & ~letter) | np.outer(digit, plain & ~digit)
    cuts |= np.outer(sign, digit) | np.outer(sign & ~among(39), letter)
    for token in tokens:
        for a, b in zip(token, token[1:], strict=False):
            cuts[a, b] = False
    return cuts


@lru_cache(2)
def _token_table(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    tokens, added = vocabulary(path)
    tokens |= {i: t.encode() for t, i in added.items()}
    row = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
    sizes = np.array([len(t) for t in row], np.int64)
    return np.frombuffer(b"".join(row), np.uint8), np.cumsum(sizes) - sizes, sizes


def spread(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts`` consecutive numbers from each of ``first`` on."""
    return np.arange(counts.sum()) + np.repeat(first - (np.cumsum(counts) - counts), counts)


def spell(ids: np.ndarray, table: tuple[np.ndarray, np.ndarray, np.ndarray]) -> bytes:
    """The bytes that token ids stand for."""
    data, first, sizes = table
    return data[spread(first[ids], sizes[ids])].tobytes()


class FragmentEncoder:
    """Encodes whole texts as the tokenizer file says, fragment by fragment.

    All fragments of a piece of text are hashed at once, and only distinct ones
    are looked up among those that the worker has met before.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        tokens, added = vocabulary(path)
        self.added = [t.encode() for t in added]
        self.cuts = certain_cuts(list(tokens.values())).ravel()
        self.spelling = _token_table(path)
        #: Last bytes after which a text may always be cut before a space.
        self.before_space = frozenset(np.flatnonzero(self.cuts.reshape(256, 256)[:, 32]).tolist())
        if any(b" " in t for t in self.added):  # such a token could reach over the cut
            self.before_space = frozenset()
        self._forget()

    def _forget(self) -> None:
        #: Hashes in ascending order, and the number of each one's fragment.
        self.hashes, self.numbers = np.empty(0, np.uint64), np.empty(0, np.int32)
        self.ids = np.empty(0, "<u4")
        self.ends = np.zeros(1, np.int64)

    def _learn(self, hashes: np.ndarray, fragments: list[bytes]) -> None:
        """Encode fragments that aren't known yet; ``hashes`` ascend.

        Those between which a text could be cut for certain are encoded in one
        go, as one text, and told apart by the sizes of the tokens.
        """
        in_line = np.array([x[0] == 32 and x[-1] in self.before_space for x in fragments])
        linked = [x for x, c in zip(fragments, in_line.tolist(), strict=True) if c]
        others = [x.decode() for x, c in zip(fragments, in_line.tolist(), strict=True) if not c]
        joined, *coded = self.tokenizer.encode_batch_fast([b"".join(linked).decode(), *others], add_special_tokens=False)
        ids = np.array(joined.ids, "<u4")
        cut = np.searchsorted(np.cumsum(self.spelling[2][ids]), np.cumsum([len(x) for x in linked])) + 1
        coded = [e.ids for e in coded]
        sizes = np.concatenate((np.diff(cut, prepend=0), [len(x) for x in coded])).astype(np.int64)
        numbers = np.empty(len(fragments), np.int32)
        numbers[np.argsort(~in_line, kind="stable")] = np.arange(len(fragments)) + len(self.numbers)
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.numbers = np.insert(self.hashes, at, hashes), np.insert(self.numbers, at, numbers)
        self.ids = np.concatenate((self.ids, ids, np.fromiter(chain.from_iterable(coded), "<u4")))
        self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(sizes)))

    def _encode_fragments(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all fragments, and how many each has."""
        hashes, first, which = np.unique(span_hashes(data, starts), return_index=True, return_inverse=True)
        if len(self.hashes) > CACHE:
            self._forget()
        known = np.append(self.hashes, np.uint64(0))[np.searchsorted(self.hashes, hashes)] == hashes
        if not known.all():
            stops = np.append(starts, len(data))
            new = first[~known]
            spans = zip(stops[new].tolist(), stops[new + 1].tolist(), strict=True)
            self._learn(hashes[~known], [data[a:b].tobytes() for a, b in spans])
        number = self.numbers[np.searchsorted(self.hashes, hashes)][which]
        counts = self.ends[number + 1] - self.ends[number]
        return self.ids[spread(self.ends[number], counts)], counts

    def encode_joined(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts laid end to end, and how many each text has.

        ``data`` holds the bytes, ``ends`` where each text ends.
        """
        begins = np.concatenate(([0], ends[:-1])).astype(np.int64)
        if not len(data):
            return np.empty(0, "<u4"), np.zeros(len(ends), np.int64)
        cut = np.ones(len(data), bool)
        cut[1:] = self.cuts[(data[:-1].astype(np.uint16) << 8) | data[1:]]
        cut[begins[begins < len(data)]] = True
        starts = np.flatnonzero(cut)
        groups = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(data), PIECE)), len(starts)))
        stops = np.append(starts, len(data))
        parts = [self._encode_fragments(data[stops[a]: stops[b]], starts[a:b] - starts[a])
                 for a, b in zip(groups[:-1], groups[1:], strict=True)]
        ids, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
        total = np.concatenate(([0], np.cumsum(counts)))
        sizes = total[np.searchsorted(starts, ends)] - total[np.searchsorted(starts, begins)]
        whole = data.tobytes()
        if any(t in whole for t in self.added) or spell(ids, self.spelling) != whole:
            # Added tokens are found in a whole text before anything else.  The
            # other case is that of two fragments with the same hash.
            coded = [self.tokenizer.encode(whole[a:b].decode(), add_special_tokens=False).ids
                     for a, b in zip(begins.tolist(), ends.tolist(), strict=True)]
            return np.concatenate([np.array(x, "<u4") for x in coded]), np.array([len(x) for x in coded])
        return ids, sizes

    def encode_column(self, texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Runs of whole texts of a binary column: first and last row, ids, and ids per text."""
        for a, b, data, ends in pieces(texts, PIECE // 2):
            yield a, b, *self.encode_joined(data, ends)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        out = []
        for _, _, ids, sizes in self.encode_column(pa.array(texts, pa.binary())):
            out += [x.tobytes() for x in np.split(ids, np.cumsum(sizes)[:-1])]
        return out


@lru_cache(2)
def encoder(path: str) -> FragmentEncoder:
    """One encoder per worker process and file."""
    return FragmentEncoder(path)


def shared_file(df: DataFrame, path: str) -> str:
    """Send a small file to every executor and return its name there."""
    df.sparkSession.sparkContext.addFile(path)
    return os.path.basename(path)


def encode_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the token ids of every text, as ``ids`` (array of int).

    ``tokenizer`` is the path of a byte-level BPE file of the tokenizers
    library, on the driver.  Null and empty texts have no ids.  Repeated rows
    are encoded once each.
    """
    name = shared_file(docs, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(SparkFiles.get(name))
        for batch in batches:
            for a, b, ids, sizes in coder.encode_column(batch.column(1)):
                ends = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.ListArray.from_arrays(ends, pa.array(ids.astype("<i4")))],
                    ["id", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).cast("binary").alias("text")) \
        .mapInArrow(run, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decode_documents(encoded: DataFrame, tokenizer: str, ids_col: str = "ids", out: str = "decoded") -> DataFrame:
    """``encoded`` with the text of ``ids_col`` as a column ``out``.

    Ids that the vocabulary lacks add nothing; bytes that form no character
    become U+FFFD.  Null and empty id lists give an empty text.
    """
    name = shared_file(encoded, tokenizer)
    schema = encoded.drop(out).schema.add(out, "string")
    names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _token_table(SparkFiles.get(name))
        for batch in batches:
            texts = []
            for ids in batch.column(batch.schema.get_field_index(ids_col)):
                i = ids.values.to_numpy(zero_copy_only=False) if ids.is_valid else np.empty(0, np.int32)
                texts.append(spell(i[(i >= 0) & (i < len(table[2]))], table).decode("utf-8", "replace"))
            keep = [c for c in names if c != out]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(batch.schema.get_field_index(c)) for c in keep], pa.array(texts, pa.string())],
                [*keep, out])

    return encoded.mapInArrow(run, schema)
