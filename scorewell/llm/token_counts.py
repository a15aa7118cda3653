"""Counting the tokens of whole texts with a BPE piece model compiled to a finite-state transducer.

The tokens of a growing text are known character by character: of all pieces that end at the newest
character exactly one can follow the last piece of the text before it. So the merge rules compile into
a deterministic transducer whose state is what the next characters can still change (the last few
characters, and the pieces ending where a longer piece may yet begin) and whose transitions carry how many tokens the character adds
or takes away. States and transitions are compiled when first met and then looked up.

No piece spans the start of a word, so the transducer is back in its first state there. A chunk of
text is therefore a short map: what stands before its first word start, a finished count, and what
stands after its last one. Two neighbouring maps compose into one, in any grouping, which gives the
count of a text of any length from its chunks.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache, reduce
from heapq import heappop, heappush
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

#: Texts are handled in chunks of so many characters.
CHUNK_CHARS = 1 << 16
#: Entries that each of a worker's lookup tables holds before it starts afresh.
REMEMBERED = 600_000
SPACE = "▁"
_WORD_START = re.compile(r"(?<=[^ ]) ")


class ChunkMap(NamedTuple):
    """What a chunk does to a count: ``inner`` is None while the chunk holds no word start."""

    head: str
    inner: int | None
    tail: str


class TokenTransducer:
    """Counts tokens as ``SentencePieceProcessor.encode`` yields them.

    For BPE models with byte fallback that leave texts as they are but for a space put before them;
    others raise ValueError.
    """

    def __init__(self, model_path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_file=model_path)
        special = (library.is_control, library.is_unknown, library.is_byte, library.is_unused)
        self._scores = {
            library.id_to_piece(i): library.get_score(i)
            for i in range(library.get_piece_size())
            if not any(test(i) for test in special)
        }
        self._beginnings = {piece[:n] for piece in self._scores for n in range(1, len(piece))}
        self._follows: dict[tuple[str | None, str], bool] = {}
        self._forget()
        for probe in ("Two words", "  a  b ", "x\n\ny▁z 一\U0001f9ff<s>", "\u0000 ﬁ Á"):
            if self.count(probe) != len(library.encode(probe)):
                raise ValueError(f"{model_path} is not a BPE model without normalisation")

    def _forget(self) -> None:
        self._states: list[tuple[str, tuple]] = [("", ((0, None, 0),))]
        self._numbers = {self._states[0]: 0}
        self._steps: dict[tuple[int, str], tuple[int, int]] = {}
        self._words: dict[str, int] = {}

    def _merge(self, text: str) -> list[str]:
        """The pieces of a text: the best-scored neighbours merge first, the leftmost of equals."""
        pieces = list(text)
        before, after = list(range(-1, len(text) - 1)), list(range(1, len(text) + 1))
        waiting: list[tuple[float, int, int]] = []

        def offer(left: int) -> None:
            if left >= 0 and after[left] < len(text):
                pair = pieces[left] + pieces[after[left]]
                if pair in self._scores:
                    heappush(waiting, (-self._scores[pair], left, len(pair)))

        for left in range(len(text) - 1):
            offer(left)
        while waiting:
            _, left, size = heappop(waiting)
            right = after[left]
            if not pieces[left] or right == len(text) or len(pieces[left]) + len(pieces[right]) != size:
                continue  # one of the two has merged with another piece meanwhile
            pieces[left], pieces[right] = pieces[left] + pieces[right], ""
            after[left] = after[right]
            if after[left] < len(text):
                before[after[left]] = left
            offer(before[left])
            offer(left)
        return [piece for piece in pieces if piece]

    def _can_follow(self, last: str | None, piece: str) -> bool:
        known = self._follows.get((last, piece))
        if known is None:
            if len(self._follows) > REMEMBERED:
                self._follows.clear()
            wanted = [piece] if last is None else [last, piece]
            known = self._follows[last, piece] = self._merge("".join(wanted)) == wanted
        return known

    def _compile(self, state: int, char: str) -> tuple[int, int]:
        """The transition from ``state`` on ``char``: the next state and the change of the count."""
        recent, ends = self._states[state]
        if char not in self._scores:  # spelled out as bytes, which never merge
            return 0, len(char.encode())
        text = recent + char
        for start, last, count in ends:
            piece = text[start:]
            if piece in self._scores and self._can_follow(last, piece):
                break
        added = count + 1
        still_open = [(at, last, n - added) for at, last, n in ends if text[at:] in self._beginnings]
        cut = still_open[0][0] if still_open else len(text)
        still_open.append((len(text), piece, 0))
        following = (text[cut:], tuple((at - cut, last, n) for at, last, n in still_open))
        if following not in self._numbers:
            self._numbers[following] = len(self._states)
            self._states.append(following)
        return self._numbers[following], added

    def _count_word(self, word: str) -> int:
        state = total = 0
        steps = self._steps
        for char in SPACE + word:
            step = steps.get((state, char))
            if step is None:
                step = steps[state, char] = self._compile(state, char)
            state = step[0]
            total += step[1]
        return total

    def _count_words(self, text: str) -> int:
        """Tokens of a text before which a space is put."""
        words = text.replace(SPACE, " ").split(" ")
        known = self._words
        total = 0
        spaces = 1
        for word in words:
            if not word:
                spaces += 1
                continue
            if spaces > 1:  # runs of spaces have pieces of their own, which tie in score
                total += self._count_spaced(spaces, word)
                spaces = 1
                continue
            count = known.get(word)
            if count is None:
                count = self._count_word(word)
                if len(word) <= 40:
                    known[word] = count
            total += count
        if spaces > 1:
            total += self._count_spaced(spaces - 1, "")
        return total

    def _count_spaced(self, spaces: int, word: str) -> int:
        """A word behind several spaces: only its first space can merge with the word itself."""
        if not word:
            return self._count_run(spaces)
        if self._leaves_space(word):
            return self._count_word(word) - 1 + self._count_run(spaces)
        return self._count_word(word) + self._count_run(spaces - 1)

    @lru_cache(maxsize=10_000)
    def _leaves_space(self, word: str) -> bool:
        return self._merge(SPACE + word)[0] == SPACE

    @lru_cache(maxsize=1000)
    def _count_run(self, spaces: int) -> int:
        return len(self._merge(SPACE * spaces)) if spaces else 0

    def chunk_map(self, chunk: str) -> ChunkMap:
        found = _WORD_START.search(chunk)
        if not found:
            return ChunkMap(chunk, None, "")
        first, last = found.start(), _last_word_start(chunk)
        inner = self._count_words(chunk[first + 1 : last]) if last > first else 0
        return ChunkMap(chunk[:first], inner, chunk[last:])

    def compose(self, left: ChunkMap, right: ChunkMap) -> ChunkMap:
        if left.inner is None:
            return right._replace(head=left.head + right.head)
        if right.inner is None:
            return left._replace(tail=left.tail + right.head)
        between = self._count_words((left.tail + right.head)[1:])
        return ChunkMap(left.head, left.inner + between + right.inner, right.tail)

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if len(self._words) > REMEMBERED:
            self._words.clear()
        if len(self._steps) > REMEMBERED:
            self._forget()
        if len(text) <= CHUNK_CHARS:
            return self._count_words(text)
        text = text.replace(SPACE, " ")
        chunks = (text[i : i + CHUNK_CHARS] for i in range(0, len(text), CHUNK_CHARS))
        whole = reduce(self.compose, map(self.chunk_map, chunks))
        total = self._count_words(whole.head)
        if whole.inner is not None:
            total += whole.inner + self._count_words(whole.tail[1:])
        return total


def _last_word_start(chunk: str) -> int:
    """Where the last space after a non-space stands."""
    end = len(chunk)
    while True:
        at = chunk.rfind(" ", 0, end)
        if at > 0 and chunk[at - 1] != " ":
            return at
        end = at


@lru_cache(maxsize=2)
def _transducer(model_path: str) -> TokenTransducer:
    return TokenTransducer(model_path)


def count_tokens(
    docs: DataFrame,
    model_path: str | None = None,
    limit: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per input row: ``id_col``, n_bytes, n_tokens and over_limit (n_tokens > ``limit``).

    ``model_path`` names a sentencepiece model that every executor can open; by default
    piece_bpe_32k.model in the folder ``TOKENIZER_DIR``. Null and empty texts have no bytes and no
    tokens. Null or repeated ids pass through. An empty table gives an empty result.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    @pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        transducer = _transducer(path)
        for texts in batches:
            yield texts.map(transducer.count).astype("int64")

    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = docs.select(
        F.col(id_col), F.octet_length(text).cast("long").alias("n_bytes"), tokens(text).alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
