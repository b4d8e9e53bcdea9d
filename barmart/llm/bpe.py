"""Byte-level BPE encoding and decoding.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is
*compatible*: BPE on the pair's bytes alone gives those two tokens. Instead of replaying merges,
the encoder greedily takes the longest token at each position and backtracks on an incompatible
pair. No position is visited twice, so even a megabyte without a space takes linear time.
"""

import base64
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from barmart.llm.arrays import get_lengths, to_list_array
from barmart.llm.frames import to_utf8_bytes, with_struct_fields

# Pre-tokenisation pattern for the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16.0. `regex` recognises them, but tiktoken splits text as
# if they were unassigned, and token ids must match between the two implementations.
_NEWER_UNICODE_CHARS = (
    "\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2"
    "\ua7f1\uab6c\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    "\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1"
    "\U0001246f\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8"
    "\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2"
    "\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81"
    "\U0001df90-\U0001df96\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2"
    "\U0001e6e4\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4\U0001e6fe\U0001e6ff"
    "\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f"
)
# The leading range check rejects most characters before the large character class is evaluated.
_NEWER_UNICODE_PATTERN = re.compile(
    f"[{_NEWER_UNICODE_CHARS[0]}-{_NEWER_UNICODE_CHARS[-1]}](?<=[{_NEWER_UNICODE_CHARS}])"
)
_NONCHARACTER = "\uffff"

# The encoder resets its caches once they hold more than this many pieces and token pairs.
_MEMO_ENTRIES = 1_000_000
# A piece counts as one extra cache entry per this many bytes, to account for its text and ids.
_BYTES_PER_ENTRY = 32


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to rank (also the token id), and a pre-tokenisation pattern."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Read one base64 token and rank per line. Only the driver needs access to the file."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


class _MemoCache(dict):
    """A dict that memoises a single-argument function."""

    def __init__(self, function: Callable):
        self._function = function

    def __missing__(self, key):
        self[key] = value = self._function(key)
        return value


@dataclass(slots=True)
class _Token:
    """A vocabulary token.

    ``shorter`` is the longest token that is a proper prefix of this one. ``followers`` caches
    whether each candidate next token is compatible with it.
    """

    text: str
    size: int
    packed_id: bytes
    shorter: "_Token | None"
    followers: dict[str, bool]


class BacktrackingEncoder:
    """BPE encoder. Bytes are held as Latin-1 strings because the automaton matches strings."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str):
        self._pattern = regex.compile(pattern)
        self._ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for token in self._ranks:
            self._automaton.add_word(token)
        self._automaton.make_automaton()
        self._window = max(map(len, self._ranks))
        self._forget()

    def _forget(self) -> None:
        self._longest_token = _MemoCache(self._find_longest_token)
        # The empty start sentinel is compatible with every token that BPE merges can produce.
        self._start = self._longest_token[""] = _Token("", 0, b"", None, {})
        self._pieces, self._entries = _MemoCache(self._encode_piece), 0

    def encode(self, text: str) -> bytes:
        """Return the token ids of ``text`` as packed 32-bit integers."""
        if self._entries > _MEMO_ENTRIES:
            self._forget()
        return b"".join(map(self._pieces.__getitem__, self._split(text)))

    def _split(self, text: str) -> list[str]:
        masked_text, num_masked = _NEWER_UNICODE_PATTERN.subn(_NONCHARACTER, text)
        if not num_masked:
            return self._pattern.findall(text, concurrent=False)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked_text)
        ]

    def _find_longest_token(self, match: str) -> _Token:
        prefix_token = self._longest_token[match[:-1]]
        if match not in self._ranks:
            return prefix_token
        return _Token(
            match,
            len(match),
            self._ranks[match].to_bytes(4, "little"),
            prefix_token,
            {},
        )

    def _encode_piece(self, text: str) -> bytes:
        piece = text if text.isascii() else text.encode().decode("latin-1")
        self._entries += 1 + len(piece) // _BYTES_PER_ENTRY
        longest_token = self._longest_token
        longest_prefix = self._automaton.longest_prefix
        if piece in self._ranks:
            return longest_token[piece].packed_id
        # A prefix has only one compatible token sequence, so no position is visited twice.
        stack = []
        prev_token = self._start
        position = 0
        max_token_len = self._window
        while lookahead := piece[position : position + max_token_len]:
            token = longest_token[lookahead[: longest_prefix(lookahead)]]
            while not (is_compatible := prev_token.followers.get(token.text)):
                if not token.size:
                    position -= prev_token.size
                    token, prev_token = prev_token.shorter, stack.pop()
                elif is_compatible is None:
                    prev_token.followers[token.text] = self._compatible(
                        prev_token.text, token.text
                    )
                else:
                    token = token.shorter
            stack.append(prev_token)
            prev_token = token
            position += token.size
        return b"".join([token.packed_id for token in stack]) + prev_token.packed_id

    def _compatible(self, left: str, right: str) -> bool:
        self._entries += 1
        return self._merge(left + right) == ([left, right] if left else [right])

    def _merge(self, piece: str) -> list[str]:
        """Apply standard BPE merges. Only called on the bytes of a token pair."""
        get_rank = self._ranks.get
        no_merge_rank = float("inf")
        parts = list(piece)
        ranks = [
            get_rank(piece[i : i + 2], no_merge_rank) for i in range(len(piece) - 1)
        ]
        while ranks and (min_rank := min(ranks)) < no_merge_rank:
            i = ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = get_rank(parts[i - 1] + parts[i], no_merge_rank)
            if i < len(ranks):
                ranks[i] = get_rank(parts[i] + parts[i + 1], no_merge_rank)
        return parts


def _encode_batch(encoder: BacktrackingEncoder, texts: pa.Array) -> pa.Array:
    packed_ids = [
        encoder.encode(text.decode(errors="replace")) for text in texts.to_pylist()
    ]
    ids = np.frombuffer(b"".join(packed_ids), "<i4")
    return to_list_array(ids, get_lengths(packed_ids) // ids.itemsize)


def _build_decode_table(ranks: Mapping[bytes, int]) -> pa.Array:
    """Build an id-to-bytes lookup table with a trailing null entry for unknown ids."""
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    return pa.array(map(tokens_by_id.get, range(max(tokens_by_id) + 2)), pa.binary())


def _decode_batch(tokens_by_id: pa.Array, id_lists: pa.Array) -> pa.Array:
    unknown_id = len(tokens_by_id) - 1
    ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
    tokens = tokens_by_id.take(
        np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
    )
    counts = pc.list_value_length(id_lists).fill_null(0).to_numpy()
    return pc.if_else(
        id_lists.is_valid(), pc.binary_join(to_list_array(tokens, counts), b""), None
    )


def encode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids``, the encoding of the whole ``text`` without special tokens.

    Null or empty text produces an empty list, and invalid UTF-8 is replaced with U+FFFD. Rows are
    encoded independently, so no shuffle is needed.
    """
    broadcast_vocab = docs_df.sparkSession.sparkContext.broadcast(
        (vocabulary.ranks, vocabulary.pattern)
    )

    @arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = BacktrackingEncoder(*broadcast_vocab.value)
        return (_encode_batch(encoder, texts) for texts in batches)

    return docs_df.withColumn("token_ids", encode_udf(to_utf8_bytes()))


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column.

    The result is null if the list is null or contains a null or unknown id.
    """
    broadcast_table = df.sparkSession.sparkContext.broadcast(
        _build_decode_table(vocabulary.ranks)
    )

    @arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return _decode_batch(broadcast_table.value, id_lists)

    return df.withColumn("decoded", decode_udf("token_ids"))


def encode_and_verify(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Like `encode`, but also add a ``lossless`` flag for whether the text round-trips.

    This uses one Python worker per task, whereas chaining `encode` and `decode` needs two.
    """
    broadcast_vocab = docs_df.sparkSession.sparkContext.broadcast(
        (vocabulary.ranks, vocabulary.pattern)
    )

    @arrow_udf("token_ids array<int>, lossless boolean")
    def encode_and_verify_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ranks, pattern = broadcast_vocab.value
        encoder = BacktrackingEncoder(ranks, pattern)
        tokens_by_id = _build_decode_table(ranks)
        for texts in batches:
            ids = _encode_batch(encoder, texts)
            is_lossless = pc.equal(_decode_batch(tokens_by_id, ids), texts)
            yield pa.StructArray.from_arrays(
                [ids, is_lossless], ["token_ids", "lossless"]
            )

    return with_struct_fields(docs_df, encode_and_verify_udf(to_utf8_bytes()))
