"""Count word pieces without building them, in one pass over each word.

Word-piece tokenizing takes the longest vocabulary entry at each point of a
word. Done naively that rereads characters; here a trie of the vocabulary has a
failure link at each node: when the next character leads nowhere, the pieces
that are certain by now are popped and reading goes on behind them. Only their
number is stored, so counting costs a step or so per character.

The vocabulary is a byte-level one; a word begins with its word-start mark.

Defined cases: a null or blank text has 0 words and 0 tokens; a word that the
vocabulary can't spell is one unknown token; very long words take time in
proportion to their length.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame

from seasonlake.llm.tokens import BLANK, byte_letters

WORD_START = "Ġ"
NOWHERE = -1


class PieceCounter:
    """The automaton. Node 0 is the root; ``step`` maps (node, letter) to the next node."""

    def __init__(self, vocabulary: Iterable[str]) -> None:
        self.step: dict[tuple[int, str], int] = {}
        whole = [False]
        for piece in vocabulary:
            node = 0
            for letter in piece:
                if (node, letter) not in self.step:
                    self.step[node, letter] = len(whole)
                    whole.append(False)
                node = self.step[node, letter]
            whole[node] = bool(piece)
        children: dict[int, list[tuple[str, int]]] = {}
        for (node, letter), child in self.step.items():
            children.setdefault(node, []).append((letter, child))
        #: Where reading goes on when a node has no fitting child, and how many pieces that completes.
        self.fail, self.popped = [NOWHERE] * len(whole), [0] * len(whole)
        #: Pieces in what is left when a word ends at a node; NOWHERE if it can't be spelled.
        self.rest = [0] * len(whole)
        queue = deque([0])
        while queue:
            node = queue.popleft()
            for letter, child in children.get(node, ()):
                if whole[child]:
                    self.fail[child], self.popped[child] = 0, 1
                else:
                    back, n = self.fail[node], self.popped[node]
                    while back != NOWHERE and (back, letter) not in self.step:
                        n += self.popped[back]
                        back = self.fail[back]
                    if back != NOWHERE:
                        self.fail[child], self.popped[child] = self.step[back, letter], n
                after = self.fail[child]
                spelled = after != NOWHERE and self.rest[after] != NOWHERE
                self.rest[child] = self.popped[child] + self.rest[after] if spelled else NOWHERE
                queue.append(child)

    def count(self, word: str) -> int:
        """Pieces of a word, given in the letters of the vocabulary."""
        node = n = 0
        step, fail, popped = self.step, self.fail, self.popped
        for letter in word:
            while (after := step.get((node, letter))) is None:
                n += popped[node]
                node = fail[node]
                if node == NOWHERE:
                    return 1
            node = after
        return n + self.rest[node] if self.rest[node] != NOWHERE else 1


class Counts(dict[str, int]):
    """Pieces of every word seen; the first ``most`` words are remembered."""

    def __init__(self, tokenizer: str, most: int = 1_000_000) -> None:
        from tokenizers import Tokenizer

        read = Tokenizer.from_file(tokenizer)
        special = {t.content for t in read.get_added_tokens_decoder().values()}
        self.counter, self.letters, self.most = PieceCounter(v for v in read.get_vocab() if v not in special), byte_letters(), most

    def __missing__(self, word: str) -> int:
        n = self.counter.count(WORD_START + word.encode().decode("latin-1").translate(self.letters))
        if len(self) < self.most:
            self[word] = n
        return n


@cache
def counts(tokenizer: str) -> Counts:
    """One automaton per Python worker and vocabulary."""
    return Counts(tokenizer)


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, n_words and n_tokens of every document."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, words_of = counts(tokenizer).__getitem__, re.compile(f"[^{BLANK}]+").findall
        for batch in batches:
            n_words, n_tokens = [], []
            for text in batch.column(1):
                words = words_of(text.as_py() or "")
                n_words.append(len(words))
                n_tokens.append(sum(map(pieces, words)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())], ["doc_id", "n_words", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(counted, f"doc_id {kind}, n_words long, n_tokens long")
