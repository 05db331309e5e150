"""How many word pieces greedy longest matching gives, without building pieces.

The pieces of a vocabulary form a trie. Where a word leaves the trie, a failure
link leads to the node at which matching goes on, and a count beside it tells
how many pieces end on the way. So each character is read once, however long
the pieces are, and only counts are added up.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.llm.word_memory import WordMemory

END = "\0"


class PieceCounter:
    """Counts the longest-match pieces of a word.

    A piece that ends in ``END`` matches only at the end of a word and is
    preferred there. A character that begins no piece counts as one piece.
    """

    def __init__(self, pieces: set[str]) -> None:
        self.next: list[dict[str, int]] = [{}]
        whole = [False]
        for piece in pieces:
            node = 0
            for char in piece:
                if char not in self.next[node]:
                    self.next[node][char] = len(self.next)
                    self.next.append({})
                    whole.append(False)
                node = self.next[node][char]
            whole[node] = True
        self.fail = [0] * len(self.next)
        self.popped = [0] * len(self.next)
        level = [0]
        while level:
            below = []
            for node in level:
                for char, child in self.next[node].items():
                    if whole[child]:
                        self.popped[child] = 1
                    elif node:
                        self.fail[child], self.popped[child] = self._step(
                            self.fail[node], char, self.popped[node]
                        )
                    else:
                        self.popped[child] = int(char != END)
                    below.append(child)
            level = below

    def _step(self, node: int, char: str, count: int) -> tuple[int, int]:
        """Read ``char`` at ``node``: the node after it and the pieces so far."""
        while char not in self.next[node]:
            if not node:
                return 0, count + (char != END)
            count += self.popped[node]
            node = self.fail[node]
        return self.next[node][char], count

    def count(self, word: str) -> int:
        node = total = 0
        for char in word + END:
            node, total = self._step(node, char, total)
        while node:
            total += self.popped[node]
            node = self.fail[node]
        return total


def vocabulary(tokenizer_json: str) -> set[str]:
    """Pieces of a tokenizer file, with its mark for word ends replaced by ``END``."""
    model = json.loads(tokenizer_json)["model"]
    mark = model.get("end_of_word_suffix")
    if not mark:
        return set(model["vocab"])
    return {
        piece.removesuffix(mark) + END if piece.endswith(mark) else piece for piece in model["vocab"]
    }


def piece_counts(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Rows (doc_id, n_words, n_pieces), one for each row of ``docs``.

    Words are what the tokenizer's own rules split off, after its
    normalisation. Null and empty texts have none. Other columns are ignored.
    """

    def count(batches):
        from tokenizers import Tokenizer

        def make():
            tokenizer = Tokenizer.from_str(tokenizer_json)
            counter = PieceCounter(vocabulary(tokenizer_json))
            clean, split = tokenizer.normalizer, tokenizer.pre_tokenizer

            def sizes(words: list[bytes]) -> list[tuple[int, int]]:
                found = []
                for word in words:
                    text = word.decode("utf-8")
                    parts = split.pre_tokenize_str(clean.normalize_str(text) if clean else text)
                    found.append((len(parts), sum(counter.count(part) for part, _ in parts)))
                return found

            return WordMemory(sizes)

        memory = WordMemory.shared(("pieces", tokenizer_json), make)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = text.encode("utf-8").split() if text else []
                found = list(map(memory.lookup([words]), words))
                rows.append((sum(x[0] for x in found), sum(x[1] for x in found)))
            out = pd.DataFrame(rows, columns=["n_words", "n_pieces"], dtype="int64")
            yield out.assign(doc_id=batch["doc_id"].astype("Int64").values)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        count, "n_words long, n_pieces long, doc_id long"
    ).select("doc_id", "n_words", "n_pieces")
