"""Encode full documents as packed token ids using a ``tokenizers`` file."""

import string
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from flowforest.errors import InputError
from flowforest.llm.words import (
    IDENTITY_BYTE_MAP,
    DistinctWords,
    offsets_and_bytes,
    iter_slices,
    split_words,
)

_INPUT_BYTES = 6 * 1024 * 1024
_MEMO_BYTES = 32 * 1024 * 1024
_OUTPUT_BYTES = 1024 * 1024
_WORDS_PER_CALL = 256

# Matches a sequence of letters whose last character remains a letter under any normalisation.
_STEM = r"^\pL*[A-Za-zÀ-ÖØ-öø-ÿ]$"

# The concatenated token ids of a batch of strings, and the token count per string.
_Encoded = tuple[np.ndarray, np.ndarray]


class DocumentEncoder:
    """Encodes text as token ids followed by ``end_id``, without adding the tokenizer's special tokens.

    Works with any tokenizer. The file is read once on the driver and serialized with the job.
    """

    def __init__(self, tokenizer_path: str, end_id: int):
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self._end_id = end_id
        max_id = max(end_id, *self._load().get_vocab().values())
        self.id_type = np.dtype("<u2" if max_id < 2**16 else "<u4")

    def ids(self, text: Column) -> Column:
        """Return the token ids packed into a binary value of ``id_type`` integers. Null is treated as empty."""

        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            chunks = (
                texts[text_slice]
                for texts in batches
                for text_slice in iter_slices(texts, _INPUT_BYTES)
            )
            for ids, counts in self._encode(self._load(), chunks):
                yield as_binary(
                    np.insert(ids, np.cumsum(counts), self._end_id), counts + 1
                )

        return arrow_udf(encode, "binary")(text)

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode(
        self, tokenizer: Tokenizer, batches: Iterator[pa.Array]
    ) -> Iterator[_Encoded]:
        for texts in batches:
            encoded = [
                self._ids_of(tokenizer, text or "") for text in texts.to_pylist()
            ]
            yield np.concatenate(encoded), np.array([len(ids) for ids in encoded])

    def _ids_of(self, tokenizer: Tokenizer, text: str) -> np.ndarray:
        return np.array(
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            self.id_type,
        )


class WordwiseEncoder(DocumentEncoder):
    """Produces the same ids as :class:`DocumentEncoder` several times faster by caching word encodings per task.

    The tokenizer must drop whitespace, use an end-of-word suffix, and split letters from punctuation.
    """

    def __init__(self, tokenizer_path: str, end_id: int):
        super().__init__(tokenizer_path, end_id)
        tokenizer = self._load()
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        vocabulary = tokenizer.get_vocab()
        if not suffix:
            raise InputError(f"{tokenizer_path} doesn't mark the ends of words")
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True

    def _encode(
        self, tokenizer: Tokenizer, batches: Iterator[pa.Array]
    ) -> Iterator[_Encoded]:
        cache = _EncodingCache(partial(self._encode_units, tokenizer))
        for texts in batches:
            slices = list(iter_slices(texts, _OUTPUT_BYTES))
            words = DistinctWords(
                pa.concat_arrays(
                    [
                        split_words(texts[text_slice], IDENTITY_BYTE_MAP)
                        for text_slice in slices
                    ]
                )
            )
            pretokens = DistinctWords(_split_trailing_punctuation(words.words))
            ids_by_word = _to_list_array(
                *_gather_token_ids(
                    pretokens, cache.get(pretokens.words), slice(0, len(words.words))
                )
            )
            for text_slice in slices:
                yield _gather_token_ids(words, ids_by_word, text_slice)

    def _encode_units(
        self, tokenizer: Tokenizer, pretokens: pa.StringArray
    ) -> pa.ListArray:
        is_stem = pc.match_substring_regex(pretokens, _STEM).to_numpy(
            zero_copy_only=False
        )
        encoded = [
            (np.empty(0, self.id_type), np.empty(0, int)),
            *_encode_in_batches(
                self._encode_stems, tokenizer, pretokens.filter(is_stem)
            ),
            *_encode_in_batches(
                self._encode_each, tokenizer, pretokens.filter(~is_stem)
            ),
        ]
        inverse_order = np.argsort(np.argsort(~is_stem, kind="stable"))
        return _to_list_array(*map(np.concatenate, zip(*encoded, strict=True))).take(
            inverse_order
        )

    def _encode_stems(self, tokenizer: Tokenizer, stems: list[str]) -> _Encoded:
        """Encode the stems as a single string, which is twice as fast as encoding them separately.

        If there are as many end-of-word tokens as stems, each stem has exactly one and the ids can be split
        there. Otherwise, fall back to per-word encoding.
        """
        ids = self._ids_of(tokenizer, " ".join(stems))
        ends = np.flatnonzero(self._ends_word[ids])
        return (
            (ids, np.diff(ends, prepend=-1))
            if len(ends) == len(stems)
            else self._encode_each(tokenizer, stems)
        )

    def _encode_each(self, tokenizer: Tokenizer, words: list[str]) -> _Encoded:
        encoding = tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, self.id_type), np.bincount(
            np.array(encoding.word_ids, int), minlength=len(words)
        )


class _EncodingCache:
    """Caches the result of ``encode_fn`` for each string, and resets once the size limit is exceeded.

    Cached keys are probed against the requested keys, so the hash table is only as large as one request.
    Entries stay in their original Arrow chunks, so the cache is never copied in full.
    """

    def __init__(self, encode_fn: Callable[[pa.StringArray], pa.Array]):
        self._compute = encode_fn
        self._known = self._computed(pa.array([], pa.string()))

    def get(self, distinct_keys: pa.StringArray) -> pa.Array:
        if self._known.nbytes > _MEMO_BYTES:
            self._known = self._computed(distinct_keys[:0])
        request_indices = pc.index_in(self._known["key"], distinct_keys)
        hit_indices = request_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_keys)), hit_indices)
        new_entries = self._computed(distinct_keys.take(miss_indices))
        values = [
            *self._known["value"].filter(request_indices.is_valid()).chunks,
            *new_entries["value"].chunks,
        ]
        self._known = pa.concat_tables([self._known, new_entries])
        return pa.concat_arrays(values).take(
            np.argsort(np.append(hit_indices, miss_indices))
        )

    def _computed(self, keys: pa.StringArray) -> pa.Table:
        return pa.table({"key": keys, "value": self._compute(keys)})


def as_binary(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Pack ``ids`` into an Arrow binary array whose i-th value holds ``counts[i]`` ids."""
    offsets = pa.py_buffer(_offsets(counts * ids.itemsize))
    return pa.BinaryArray.from_buffers(
        pa.binary(), len(counts), [None, offsets, pa.py_buffer(ids)]
    )


def _split_trailing_punctuation(words: pa.StringArray) -> pa.ListArray:
    """Split each word into ``[stem, trailing punctuation]``, or ``[word, ""]`` if it does not have that form."""
    offsets, data = offsets_and_bytes(words)
    stems = pc.ascii_rtrim(words, string.punctuation)
    prefix_lengths = pc.if_else(
        pc.match_substring_regex(stems, _STEM),
        pc.binary_length(stems),
        pc.binary_length(words),
    )
    split_offsets = np.repeat(offsets, 2)[:-1]
    split_offsets[1::2] += prefix_lengths.to_numpy()
    pretokens = pa.StringArray.from_buffers(
        2 * len(words), pa.py_buffer(split_offsets), pa.py_buffer(data)
    )
    return _to_list_array(pretokens, np.full(len(words), 2))


def _encode_in_batches(
    encode_fn: Callable[[Tokenizer, list[str]], _Encoded],
    tokenizer: Tokenizer,
    words: pa.StringArray,
) -> Iterator[_Encoded]:
    for start in range(0, len(words), _WORDS_PER_CALL):
        yield encode_fn(
            tokenizer,
            words[start : start + _WORDS_PER_CALL]
            .to_numpy(zero_copy_only=False)
            .tolist(),
        )


def _gather_token_ids(
    distinct: DistinctWords, ids_by_word: pa.ListArray, text_slice: slice
) -> _Encoded:
    bounds = distinct.text_bounds[text_slice.start : text_slice.stop + 1]
    token_ids = ids_by_word.take(distinct.occurrences[bounds[0] : bounds[-1]])
    return token_ids.values.to_numpy(), np.diff(
        token_ids.offsets.to_numpy()[bounds - bounds[0]]
    )


def _to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(_offsets(counts), values)


def _offsets(counts: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(counts)).astype(np.int32)
