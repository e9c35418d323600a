"""Tokenize text on the executors with a pretrained tokenizer."""

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, lru_cache, partial
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from martworks.storage import files

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Encoding uses about 15 bytes of memory per character in a batch.
BATCH_CHARS = 2_000_000
BATCH_TEXTS = 50_000

# Pre-tokenization pattern for byte-level BPE. The standard pattern also splits off the last
# character of a whitespace run. That needs a lookahead, which would force the regex engine to
# backtrack on every word, so texts are split at those positions beforehand.
BYTE_LEVEL_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
)
_WHITESPACE_CHARS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PENULTIMATE_WHITESPACE = re.compile(
    f"[{_WHITESPACE_CHARS}](?=[{_WHITESPACE_CHARS}][^{_WHITESPACE_CHARS}])"
)
# A space followed by non-whitespace always starts a new token. These are the possible leading
# bytes of a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = b"\t\n\x0b\x0c\r \xc2\xe1\xe2\xe3"
_FIRST_SPACED_WORD = re.compile(rb" [^%b]|\Z" % _WHITESPACE_LEAD_BYTES)
# Bytes that map to themselves in a byte-level vocabulary; the rest map to U+0100 onwards.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Anything but Latin, Greek, Cyrillic, punctuation, kana, common ideographs, Hangul and emoji.
# Outside those blocks, Unicode versions disagree on which characters are letters.
_FALLBACK_CHAR_PATTERN = re.compile(
    r"[^\x00-\u0523\u1e00-\u206f\u20a0-\u20bf\u3000-\u30ff\u4e00-\u9fa5\uac00-\ud7a3"
    r"\U0001f300-\U0001f64f]"
)


class Encoder:
    """Text encoder that produces the same ids as `tokenizers` for a given tokenizer definition.

    No special tokens are added, and any in the input are treated as ordinary text. Plain byte-level
    BPE uses `tiktoken`, which is several times faster, wherever the two libraries agree.
    """

    def __init__(self, definition: str):
        self._definition = definition
        ranks = _byte_level_ranks(json.loads(definition))
        self._fast = _ByteLevelEncoder(ranks) if ranks else None

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        fast_mask = [
            self._fast and (t.isascii() or not _FALLBACK_CHAR_PATTERN.search(t))
            for t in texts
        ]
        fast_ids = self._fast and self._fast.encode(compress(texts, fast_mask))
        for text, use_fast_path in zip(texts, fast_mask):
            if use_fast_path:
                yield next(fast_ids)
            else:
                yield np.array(
                    self._general.encode(text, add_special_tokens=False).ids, np.uint32
                )


class _ByteLevelEncoder:
    """BPE encoder that encodes each distinct word once per batch, then reassembles the texts."""

    def __init__(self, ranks: dict[bytes, int]):
        unused_id = max(ranks.values()) + 1
        # Never emitted. With no special tokens, the search for them would stop at every character.
        special_tokens = {"<|unused|>": unused_id}
        encoding = tiktoken.Encoding(
            "byte_level",
            pat_str=BYTE_LEVEL_WORD_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        self._merge = partial(encoding.encode_to_numpy, disallowed_special=())
        self._token_bytes = np.zeros(unused_id, np.int64)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        prefixes = []
        word_buffer = bytearray()
        text_offsets = [0]
        for data in map(str.encode, texts):
            prefix_end = _FIRST_SPACED_WORD.search(data).start()
            prefixes.append(data[:prefix_end])
            word_buffer += data[prefix_end:]
            text_offsets.append(len(word_buffer))
        ids, id_offsets = self._encode_words(word_buffer, text_offsets)
        for prefix, (start, end) in zip(prefixes, pairwise(id_offsets)):
            yield np.concatenate([self._encode_whole(prefix.decode()), ids[start:end]])

    def _encode_words(
        self, words: bytearray, offsets: list[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of space-prefixed words and the token offset of each byte offset."""
        data = np.frombuffer(words, np.uint8)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        bounds = np.append(
            spaces[~np.isin(data[1:][spaces], list(_WHITESPACE_LEAD_BYTES))], len(data)
        )
        buffers = pa.py_buffer(bounds), pa.py_buffer(data)
        dict_array = pa.LargeStringArray.from_buffers(
            len(bounds) - 1, *buffers
        ).dictionary_encode()
        unique_words = dict_array.dictionary
        byte_bounds = np.frombuffer(
            unique_words.buffers()[1], np.int64, len(unique_words) + 1
        )
        ids = self._encode_whole(
            unique_words.buffers()[2].to_pybytes()[: byte_bounds[-1]].decode()
        )
        id_bounds = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), byte_bounds, side="right"
        )
        id_lists = pa.LargeListArray.from_arrays(id_bounds, ids).take(
            dict_array.indices
        )
        return (
            id_lists.values.to_numpy(),
            id_lists.offsets.to_numpy()[np.searchsorted(bounds, offsets)],
        )

    def _encode_whole(self, text: str) -> np.ndarray:
        bounds = [
            0,
            *(match.end() for match in _PENULTIMATE_WHITESPACE.finditer(text)),
            len(text),
        ]
        return np.concatenate(
            [self._merge(text[start:end]) for start, end in pairwise(bounds)]
        )


def _byte_level_ranks(definition: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for a plain byte-level BPE with ids in merge order, otherwise None."""
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    is_plain_bpe = (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(token["special"] for token in definition.get("added_tokens", []))
    )
    if not is_plain_bpe:
        return None
    non_printable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
    byte_decoder = {byte: byte for byte in PRINTABLE_BYTES} | dict(
        enumerate(non_printable, 256)
    )
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    tokens = [*map(chr, byte_decoder), *merged_tokens]
    ids = [model["vocab"].get(token) for token in tokens]
    if None in ids or ids[256:] != sorted(set(ids[256:])):
        return None
    return {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in zip(tokens, ids)
    }


@lru_cache(maxsize=2)
def _get_encoder(definition: str) -> Encoder:
    return Encoder(definition)


def load_encoder(
    spark: SparkSession, path: str | None = None
) -> Callable[[Iterable[str | None]], Iterator[np.ndarray]]:
    """Return an executor-side function that encodes texts to token ids, treating null as empty.

    `path` points to a `tokenizers` JSON file on any file system Spark can read. It defaults to the
    byte-level BPE in the local `$TOKENIZER_DIR` directory. The file is broadcast to the executors.
    """
    path = (
        path
        or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_TOKENIZER}"
    )
    definition = spark.sparkContext.broadcast(files.read_text(spark, path))

    def encode(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        batch, num_chars = [], 0
        for text in texts:
            batch.append(text or "")
            num_chars += len(batch[-1])
            if num_chars >= BATCH_CHARS or len(batch) == BATCH_TEXTS:
                yield from _get_encoder(definition.value).encode(batch)
                batch, num_chars = [], 0
        yield from _get_encoder(definition.value).encode(batch)

    return encode
