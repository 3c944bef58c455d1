"""Encoding texts with a tokenizer file, inside Spark tasks.

A tokenizer never joins characters across the start of a white-space run, so a
text can be encoded word by word.  Words repeat: of every few megabytes of
text only the distinct words are encoded, many at a time as one text, and the
ids are dealt out to the places where each word stands.  That is several times
faster than encoding whole texts, gives the same ids and keeps nothing between
batches.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Ids are kept and hashed as little-endian unsigned 32-bit integers.
ID_BYTES = 4
#: Text whose words are looked up together, in bytes; one longer text is handled alone.
_SLICE_BYTES = 12_000_000
#: Distinct words encoded as one text.
_WORDS_AT_ONCE = 40_000

#: Marks in prepared texts, which therefore must not hold them: no space before, end of text, kept whole.
_BARE, _END, _WHOLE = "\x1c", "\x1d", "\x1e"
_MARKS = r"[\x1c-\x1f]"
#: White space other than single spaces and line breaks between words.
_ODD_SPACES = (
    r"^\s|\s$|[ \n][ \n]|[\t\r\f\v\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]|" + _MARKS
)
#: What a tokenizer that drops spaces splits words into, each with an id that ends a word.
_UNIT = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
#: Words of characters that normalising changes one by one, so that their units can be counted beforehand.
_COUNTABLE = r"^[!-~\x{a1}-\x{12f}\x{131}-\x{17f}]+$"


class Encoder:
    """Ids of texts; special tokens written out in a text are ordinary text."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._drops_spaces = not len(self._ids(" \n"))
        vocabulary = self._tokenizer.get_vocab()
        edges = [i for t, i in vocabulary.items() if (t.endswith("</w>") if self._drops_spaces else t[0] in "ĠĊ")]
        self._edges = np.isin(np.arange(max(vocabulary.values()) + 1), edges)

    def _ids(self, text: str) -> np.ndarray:
        return np.frombuffer(array("I", self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids), np.uint32)

    def _ids_of_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``words`` one after another, and the number of each word's."""
        if self._drops_spaces:
            units = pc.count_substring_regex(pc.utf8_lower(words), _UNIT).to_numpy()
            ids = self._ids(" ".join(words.to_pylist()))
            ends = np.concatenate(([0], np.flatnonzero(self._edges[ids]) + 1))
            last = np.cumsum(units)
            found = ends[last] if len(ends) == last[-1] + 1 else None
        else:
            # a word without a space before it follows a line break instead, whose id is taken away again
            bare = pc.starts_with(words, _BARE)
            spaced = pc.binary_join_element_wise(" ", words, "")
            texts = pc.if_else(pc.starts_with(words, "\n"), words, pc.if_else(bare, pc.replace_substring(words, _BARE, "\n"), spaced))
            ids = self._ids("".join(texts.to_pylist()))
            starts = np.flatnonzero(self._edges[ids])
            found = np.append(starts[1:], len(ids)) if len(starts) == len(words) else None
            if found is not None:
                keep = np.ones(len(ids), bool)
                bare = bare.to_numpy(zero_copy_only=False)
                keep[starts[bare]] = False
                return ids[keep], np.diff(found, prepend=0) - bare
        if found is None:
            return self._ids_one_by_one(words)
        return ids, np.diff(found, prepend=0)

    def _ids_one_by_one(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        before = "" if self._drops_spaces else " "
        each = [self._ids(w[1:] if w[:1] == _BARE else w if w[:1] == "\n" else before + w) for w in words.to_pylist()]
        return np.concatenate([*each, np.zeros(0, np.uint32)]), np.array([len(e) for e in each], np.int64)

    def _ids_of_pieces(self, pieces: pa.Array, whole: dict[str, str], end_id: int) -> pa.Array:
        """The bytes of the ids of every distinct piece of some texts."""
        marked = pc.match_substring_regex(pieces, f"^[{_END}{_WHOLE}]").to_numpy(zero_copy_only=False)
        single = np.zeros(len(pieces), bool)
        if self._drops_spaces:
            single = ~marked & ~pc.match_substring_regex(pieces, _COUNTABLE).to_numpy(zero_copy_only=False)
        common = np.flatnonzero(~marked & ~single)
        order = [common, np.flatnonzero(single), np.flatnonzero(marked)]
        found = [self._ids_of_words(pieces.take(pa.array(common[i : i + _WORDS_AT_ONCE]))) for i in range(0, len(common), _WORDS_AT_ONCE)]
        found.append(self._ids_one_by_one(pieces.take(pa.array(order[1]))))
        for piece in pieces.take(pa.array(order[2])).to_pylist():
            ids = np.array([end_id], np.uint32) if piece == _END else self._ids(whole[piece])
            found.append((ids, np.array([len(ids)])))
        ends = np.cumsum(np.concatenate([[0], *(sizes for _, sizes in found)]), dtype=np.int64) * ID_BYTES
        data = np.concatenate([ids for ids, _ in found])
        ids = pa.Array.from_buffers(pa.binary(), len(pieces), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])
        return ids.take(pa.array(np.argsort(np.concatenate(order))))

    def _encode_slice(self, texts: pa.Array, end_id: int) -> pa.Array:
        odd = pc.match_substring_regex(texts, _MARKS if self._drops_spaces else _ODD_SPACES)
        whole = {_WHOLE + str(i): texts[i].as_py() for i in np.flatnonzero(odd.to_numpy(zero_copy_only=False)).tolist()}
        if whole:
            texts = pc.replace_with_mask(texts, odd, pa.array(list(whole), texts.type))
        if self._drops_spaces:
            lists = pc.ascii_split_whitespace(pc.binary_join_element_wise(texts, _END, " "))
        else:
            bare = pc.if_else(odd, "", _BARE)
            marked = pc.binary_join_element_wise(bare, pc.replace_substring(texts, "\n", " \n"), " " + _END, "")
            lists = pc.split_pattern(marked, " ")
        words = lists.values.dictionary_encode()
        joined = self._ids_of_pieces(words.dictionary, whole, end_id).take(words.indices)
        offsets = np.frombuffer(joined.buffers()[1], np.int32)[joined.offset :][lists.offsets.to_numpy()]
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets.tobytes()), joined.buffers()[2]])

    def encode(self, texts: pa.Array, end_id: int) -> Iterator[pa.Array]:
        """The bytes of the ids of each text followed by ``end_id``, as consecutive arrays."""
        texts = pc.fill_null(texts, "")
        slices = np.cumsum(pc.binary_length(texts).to_numpy()) // _SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(slices)) + 1).tolist(), len(texts)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if b > a:
                yield self._encode_slice(texts.slice(a, b - a), end_id)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder for each file and process."""
    return Encoder(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def as_integers(ids: pa.Array) -> pa.Array:
    """The same ids as lists of 32-bit integers."""
    _, ends, data = ids.buffers()
    ends = np.frombuffer(ends, np.int32)[ids.offset : ids.offset + len(ids) + 1] // ID_BYTES
    flat = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, data])
    return pa.ListArray.from_arrays(pa.array(ends), flat)


def encoded(docs: DataFrame, tokenizer: str, end_id: int, integers: bool = False) -> DataFrame:
    """doc_id and ``ids``, the ids of the text followed by ``end_id``, in the order of ``docs``.

    Ids are given as their bytes, or as an array with ``integers``.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for ids in encoder(tokenizer).encode(batch.column(1), end_id):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(ids)), as_integers(ids) if integers else ids], ["doc_id", "ids"])
                first += len(ids)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, ids {'array<int>' if integers else 'binary'}"
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(encode, schema)
