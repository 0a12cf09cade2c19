"""Count WordPiece tokens in linear time without materializing them.

Implements LinMaxMatch from Song et al., "Fast WordPiece Tokenization" (2021), except that each failure link
stores only the number of popped tokens.
"""

import re
import string
from collections import deque
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from balcao.llm.tasks import to_valid_text, with_computed_columns, iter_word_blocks

CONTINUATION_PREFIX = "##"

_WORD_START, _INSIDE_WORD, _NOWHERE = 0, 1, -1
_PUNCTUATION = re.escape(string.punctuation).encode()
_PRETOKENIZE_PATTERN = re.compile(b"[%s]|[^%s]+" % (_PUNCTUATION, _PUNCTUATION))
_MAX_CACHED_WORDS = 300_000
_MAX_CACHED_WORD_LENGTH = 64


def read_vocabulary(path: str) -> list[str]:
    """Read a WordPiece vocabulary with one piece per line, where ``##`` marks a continuation piece.

    A SentencePiece ``.model`` file is converted: pieces with the word boundary marker become word-initial pieces
    and the rest become continuations. Single characters can be both, since the marker is also a standalone token.
    """
    if not path.endswith(".model"):
        return Path(path).read_text(encoding="utf-8").split("\n")
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = []
    for piece_id in range(model.vocab_size()):
        piece = model.id_to_piece(piece_id)
        if piece.startswith("\N{LOWER ONE EIGHTH BLOCK}"):
            pieces.append(piece[1:])
        elif not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        ):
            pieces += (
                [CONTINUATION_PREFIX + piece, piece]
                if len(piece) == 1
                else [CONTINUATION_PREFIX + piece]
            )
    return pieces


class PieceCounter:
    """Byte-level vocabulary trie with a failure link and a failure pop count at each node.

    A failure link points to the state reached after greedily popping just enough longest-match pieces for the
    remaining bytes to be a prefix of another piece. Matching never backtracks over the input.
    """

    def __init__(self, vocabulary: Iterable[str]):
        children, terminal_nodes = [{}, {}], set()
        for piece in filter(None, vocabulary):
            is_continuation = (
                piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
            )
            node = _INSIDE_WORD if is_continuation else _WORD_START
            for byte in (
                piece.removeprefix(CONTINUATION_PREFIX) if is_continuation else piece
            ).encode():
                node = children[node].setdefault(byte, len(children))
                if node == len(children):
                    children.append({})
            terminal_nodes.add(node)

        self._edges = {
            node << 8 | byte: child
            for node, edges in enumerate(children)
            for byte, child in edges.items()
        }
        self._links = [_NOWHERE] * len(children)
        self._pops = [0] * len(children)
        queue = deque([_WORD_START, _INSIDE_WORD])
        while queue:
            parent = queue.popleft()
            for byte, node in children[parent].items():
                queue.append(node)
                link = self._links[parent]
                pops = self._pops[parent]
                while link != _NOWHERE and byte not in children[link]:
                    link, pops = self._links[link], pops + self._pops[link]
                if node in terminal_nodes:
                    self._links[node], self._pops[node] = _INSIDE_WORD, 1
                elif link != _NOWHERE:
                    self._links[node], self._pops[node] = children[link][byte], pops

    def count(self, word: bytes) -> int:
        """Return the number of greedy longest-match tokens in ``word``, or 0 if it cannot be tokenized."""
        edges = self._edges
        links = self._links
        pops = self._pops
        node, token_count = _WORD_START, 0
        for byte in word:
            while (child := edges.get(node << 8 | byte)) is None:
                node, token_count = links[node], token_count + pops[node]
                if node == _NOWHERE:
                    return 0
            node = child
        while node not in (_INSIDE_WORD, _NOWHERE):
            node, token_count = links[node], token_count + pops[node]
        return token_count if node == _INSIDE_WORD else 0


def count_tokens(
    docs: DataFrame, vocabulary: Iterable[str], text_col: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` for the full text. All are 0 for null or empty text.

    Text is split on ASCII whitespace, and each ASCII punctuation mark counts as a word. Case and accents are
    preserved. There is no word length limit, and a word that cannot be tokenized counts as one unknown token.
    Rows are processed independently, empty input gives empty output, and existing output columns are overwritten.
    """
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(
        PieceCounter(vocabulary)
    )

    def count_batch_tokens(
        batches: Iterator[pa.Array],
    ) -> Iterator[dict[str, np.ndarray]]:
        cache = _TokenCountCache(broadcast_counter.value)
        for texts in batches:
            totals = [
                sum(
                    sum(map(cache.__getitem__, words))
                    for words in iter_word_blocks(text)
                )
                for text in texts.cast(pa.binary()).to_pylist()
            ]
            counts = np.frombuffer(
                b"".join(total.to_bytes(12, "little") for total in totals), "<u4"
            ).reshape(-1, 3)
            yield dict(
                zip(
                    ("n_words", "n_tokens", "n_unknown"),
                    counts.T.astype(np.int64, order="C"),
                )
            )

    return with_computed_columns(
        docs,
        count_batch_tokens,
        to_valid_text(text_col),
        "n_words bigint, n_tokens bigint, n_unknown bigint",
    )


class _TokenCountCache(dict):
    """Bounded cache of word, token and unknown counts, packed into 32-bit fields so one sum adds all three."""

    def __init__(self, counter: PieceCounter):
        super().__init__()
        self._count = counter.count

    def __missing__(self, text: bytes) -> int:
        packed_counts = 0
        for match in _PRETOKENIZE_PATTERN.finditer(text):
            token_count = self._count(match[0])
            packed_counts += (
                1 + (max(token_count, 1) << 32) + ((token_count == 0) << 64)
            )
        if len(self) == _MAX_CACHED_WORDS:
            self.clear()
        if len(text) <= _MAX_CACHED_WORD_LENGTH:
            self[text] = packed_counts
        return packed_counts
